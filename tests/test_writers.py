"""Writers and restart behaviour: backfills, appends and the landing stream."""
from __future__ import annotations

import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.test_plans import plan
from wxcast.plans import grids, streams
from wxcast.plans.reports import write_station_catalog, station_catalog
from wxcast.sources.report_store import DAY, ingest_responses, read_reports, report_days, write_reports
from wxcast.sources.tables import read_table


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-")


def test_backfill_pairs_writes_once_and_skips_written_runs(spark):
    root = os.path.join(data_root(), "sf0.01")
    store = os.path.join(scratch(), "pairs")
    args = (read_table(spark, root, "grid_messages"), read_table(spark, root, "metar_reports"), read_table(spark, root, "stations"))
    first = grids.backfill_pairs(spark, *args, store)
    assert first >= 1
    written = spark.read.parquet(store)
    assert written.count() == grids.build_pairs(spark, root).count()
    assert set(c for c in written.columns) >= {"run_date", "run_hour", "obs_2t", "gdps_2t"}
    assert grids.backfill_pairs(spark, *args, store) == 0


def test_ingest_twice_appends_nothing(spark):
    root = os.path.join(data_root(), "sf0.01")
    d = scratch()
    fetches = read_table(spark, root, "metar_fetches")
    n1 = ingest_responses(spark, fetches, f"{d}/store", f"{d}/quarantine", f"{d}/failed")
    n2 = ingest_responses(spark, fetches, f"{d}/store", f"{d}/quarantine", f"{d}/failed")
    assert n1 > 0 and n2 == 0
    store = spark.read.parquet(f"{d}/store")
    assert store.count() == store.select("station", "valid").distinct().count() == n1
    assert spark.read.parquet(f"{d}/quarantine").where(F.col("reason") == "field_count").count() > 0
    assert spark.read.parquet(f"{d}/failed").where(F.col("http_status") != 200).count() > 0


def test_ingest_reads_only_the_days_of_the_new_reports(spark):
    d = scratch()
    header = "station,valid,tmpf"
    # Made-up responses: one for a day that the store holds already, one for a new day.
    rows = [(1, "A", 200, f"{header}\nA,2020-10-02 00:00,50\nA,2020-10-02 01:00,51"), (2, "A", 200, f"{header}\nA,2020-11-05 00:00,40\nA,M,41")]
    fetches = spark.createDataFrame(rows, "fetch_id long, station string, http_status int, body string").selectExpr(
        "*", "timestamp '2021-01-01' fetched_at", "timestamp '2020-10-01' begin_date", "timestamp '2020-12-01' end_date", "'u' url"
    )
    stored = read_table(spark, os.path.join(data_root(), "sf0.01"), "metar_reports").where("tmpf IS NOT NULL")
    write_reports(stored.selectExpr("station", "valid", "tmpf").union(spark.sql("SELECT 'A', timestamp '2020-10-02 01:00', 9D")), f"{d}/store")
    days = report_days(fetches.selectExpr("timestamp '2020-10-02' valid"))
    pruned = read_reports(spark, f"{d}/store", days)
    assert re.search(rf"PartitionFilters: \[[^\]]*{DAY}", plan(pruned))
    assert [r[0] for r in pruned.select(DAY).distinct().collect()] == days
    assert ingest_responses(spark, fetches, f"{d}/store", f"{d}/quarantine", f"{d}/failed") == 2
    assert ingest_responses(spark, fetches, f"{d}/store", f"{d}/quarantine", f"{d}/failed") == 0
    assert read_reports(spark, f"{d}/store").where("station = 'A' AND tmpf = 9").count() == 1


def test_landing_restart_equals_one_pass(spark):
    root = os.path.join(data_root(), "sf0.01")
    first = sorted(streams.notification_landing(spark, root).collect())
    again = sorted(streams.notification_landing(spark, root).collect())
    assert first == again and len(first) > 0
    assert len({r.url for r in first}) == len(first)


def test_replaced_feed_file_lands_its_new_rows(spark):
    root = scratch()
    feed = read_table(spark, os.path.join(data_root(), "sf0.01"), "notifications").toPandas().sort_values("received_at")
    path = os.path.join(root, "notifications.parquet")
    feed[: len(feed) // 2].to_parquet(path, coerce_timestamps="us")
    half, runs = streams.notification_landing(spark, root).count(), streams.run_arrival(spark, root).count()
    assert streams.notification_landing(spark, root).count() == half
    feed.to_parquet(path, coerce_timestamps="us")
    whole = sorted(streams.notification_landing(spark, os.path.join(data_root(), "sf0.01")).collect())
    assert sorted(streams.notification_landing(spark, root).collect()) == whole and len(whole) > half
    assert streams.run_arrival(spark, root).count() > runs


def test_station_catalog_csv_is_sorted_with_header(spark):
    root = os.path.join(data_root(), "sf0.01")
    out = os.path.join(scratch(), "catalog")
    write_station_catalog(station_catalog(read_table(spark, root, "metar_reports")), out)
    files = [f for f in os.listdir(out) if f.endswith(".csv")]
    with open(os.path.join(out, files[0])) as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "station,latitude,longitude,elevation"
    codes = [ln.split(",")[0] for ln in lines[1:]]
    assert codes == sorted(codes) and "0E1" in codes


def test_thin_archive_keeps_schema(spark):
    root = os.path.join(data_root(), "sf0.01")
    out = os.path.join(scratch(), "thin")
    msgs = read_table(spark, root, "grid_messages")
    grids.thin_archive(msgs, out)
    thin = spark.read.parquet(out)
    assert thin.schema == grids.messages_table(spark, root).schema
    assert thin.count() == grids.level_thin(spark, root).count()
    assert thin.where((F.col("level_type") == "isobaricInhPa") & (F.col("level") == 600)).count() == 0


@pytest.mark.parametrize("name", ["swob_ingest", "observation_geo_export"])
def test_xml_jobs_skip_minute_files_and_reject_broken_documents(spark, name):
    from wxcast.plans import documents

    root = os.path.join(data_root(), "odd")
    out = getattr(documents, name)(spark, root)
    assert out.where(F.col("path").contains("minute")).count() == 0
    total = read_table(spark, root, "swob_docs").where(~F.col("path").contains("minute")).count()
    assert out.count() <= total


def test_run_range_prunes_partitions_of_the_pair_store(spark):
    from wxcast.sources.pairs import read_pairs_store, write_pairs

    root = os.path.join(data_root(), "sf0.01")
    store = os.path.join(scratch(), "pairs")
    pairs = read_table(spark, root, "pairs")
    write_pairs(pairs, store)
    write_pairs(pairs.where(F.col("forecast_time") >= "2021-01-01"), store, replace_runs=True)
    assert spark.read.parquet(store).count() == pairs.count()
    sel = read_pairs_store(spark, store, "2020-12-01", "2021-12-01")
    plan = sel._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(run_date" in plan
    want = pairs.where((F.col("forecast_time") >= "2020-12-01") & (F.col("forecast_time") < "2021-12-01")).count()
    assert sel.count() == want


def test_random_split_is_repeatable_and_near_fractions(spark):
    from wxcast.plans import training

    root = os.path.join(data_root(), "sf0.01")
    a = {(r.station, r.forecast_time, r.step_id): r.split for r in training.random_split(spark, root).collect()}
    b = {(r.station, r.forecast_time, r.step_id): r.split for r in training.random_split(spark, root).collect()}
    assert a == b
    share = sum(1 for v in a.values() if v == "train") / len(a)
    assert abs(share - 0.7) < 0.03


def test_mos_writer_outputs_coefficients_and_scored_rows(spark):
    from wxcast.plans.correctors import write_mos

    root = os.path.join(data_root(), "sf0.01")
    out = scratch()
    write_mos(read_table(spark, root, "pairs"), out)
    coef = spark.read.parquet(f"{out}/coefficients")
    assert set(coef.columns) == {"station", "run_hour", "lead_cycle", "w", "b", "n"}
    assert coef.count() == coef.select("station", "run_hour", "lead_cycle").distinct().count() > 0
    scored = spark.read.parquet(f"{out}/scored")
    assert {r.split for r in scored.select("split").distinct().collect()} <= {"validation", "test"}


def test_geo_records_reach_a_table_sink(spark):
    from wxcast.plans.documents import observation_geo_export, write_geo_records

    root = os.path.join(data_root(), "sf0.01")
    recs = observation_geo_export(spark, root)
    write_geo_records(recs, "geo_records_test", mode="overwrite")
    assert spark.table("geo_records_test").count() == recs.count()
    spark.sql("DROP TABLE geo_records_test")


def test_swob_rejects_are_quarantined_with_reason(spark):
    from wxcast.plans.documents import write_swob_rejects

    root = os.path.join(data_root(), "odd")
    out = os.path.join(scratch(), "rejects")
    write_swob_rejects(spark, read_table(spark, root, "swob_docs"), out)
    rej = spark.read.parquet(out)
    assert rej.count() > 0 and rej.where(F.col("reason").isNull()).count() == 0


def test_training_set_is_written_by_split(spark):
    from wxcast.operators.features import training_features, write_training_set

    root = os.path.join(data_root(), "sf0.01")
    out = os.path.join(scratch(), "train")
    ts = training_features(read_table(spark, root, "pairs"))
    write_training_set(ts, out)
    assert sorted(d for d in os.listdir(out) if d.startswith("split=")) == ["split=train", "split=validation"]
    assert spark.read.parquet(out).count() == ts.count()


def test_tree_report_saves_loss_and_importance(spark):
    from wxcast.plans.models import write_tree_report

    root = os.path.join(data_root(), "sf0.01")
    out = scratch()
    preds = write_tree_report(spark, read_table(spark, root, "pairs"), out)
    assert preds.count() > 0
    loss = spark.read.parquet(f"{out}/loss")
    imp = spark.read.parquet(f"{out}/importance")
    assert loss.count() >= 1 and imp.count() == 20
    assert abs(imp.agg(F.sum("importance")).first()[0] - 1.0) < 1e-6


def test_restarted_stream_with_new_files_equals_the_batch_result(spark):
    from wxcast.streaming.notifications import landed_tasks, parse_announcements, start_landing, topic_filter

    root = os.path.join(data_root(), "sf0.01")
    feed = read_table(spark, root, "notifications").orderBy("received_at")
    rows = feed.collect()
    half = len(rows) // 2
    src, landing = os.path.join(scratch(), "feed"), os.path.join(scratch(), "landing")
    spark.createDataFrame(rows[:half], feed.schema).write.parquet(os.path.join(src, "part1"))
    schema = feed.schema

    def run_once():
        q = start_landing(spark.readStream.schema(schema).parquet(os.path.join(src, "*")), landing)
        q.awaitTermination()

    run_once()
    first = landed_tasks(spark, landing).count()
    spark.createDataFrame(rows[half:], feed.schema).write.parquet(os.path.join(src, "part2"))
    run_once()
    run_once()
    got = sorted(landed_tasks(spark, landing).collect())
    batch = parse_announcements(topic_filter(feed)).where(~F.col("malformed"))
    want = batch.groupBy("url").agg(F.min(F.struct("announced_at", "target", "run_label")).alias("b")).select(
        "url", "b.target", "b.run_label", "b.announced_at"
    )
    assert got == sorted(want.collect()) and 0 < first < len(got)
