"""File announcements: topic filtering, parsing and idempotent task landing.

An announcement value is ``<yyyyMMddHHmmss[.fff]> <server> <path>``.  The
stream keeps announcements of one topic pattern (AMQP rules: ``*`` is one
word, ``#`` zero or more), parses them, quarantines malformed values and
lands one download task per file.  Which files are known already, and since
when, is the stream's keyed state.  Each micro-batch writes its new tasks
under its own batch folder, so a batch replayed after a failure finds its
work done and progress in the checkpoint never loses or repeats a task.
"""
from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxcast.streaming.feeds import file_exists, first_by_key, read_state

GLOBAL_GRIB_TOPIC = "v02.post.model_gem_global.25km.grib2.lat_lon.#"
RUN_LABEL_TOKEN = 7


def topic_regex(pattern: str) -> str:
    """Regular expression of an AMQP topic pattern over dot-separated words."""
    words = pattern.split(".")
    if words == ["#"]:
        return r"^.*$"
    out, sep = "", ""
    for i, w in enumerate(words):
        if w == "#":
            if i == 0:
                out += r"(?:[^.]+\.)*"
                sep = ""
                continue
            out += r"(?:\.[^.]+)*"
            sep = r"\."
            continue
        out += sep + (r"[^.]+" if w == "*" else re.escape(w))
        sep = r"\."
    return "^" + out + "$"


def parse_announcements(df: DataFrame) -> DataFrame:
    """Columns url, target, run_label, announced_at and a ``malformed`` flag."""
    parts = F.split("value", " ", -1)
    stamp = F.substring(F.try_element_at(parts, F.lit(1)), 1, 14)
    ok_parts = F.size(parts) == 3
    announced = F.try_to_timestamp(stamp, F.lit("yyyyMMddHHmmss"))
    ok_time = stamp.rlike(r"^[0-9]{14}$") & announced.isNotNull()
    path = F.try_element_at(parts, F.lit(3))
    base = F.substring_index(path, "/", -1)
    stem = F.regexp_replace(base, r"\.[^.]*$", "")
    label = F.split_part(stem, F.lit("_"), F.lit(RUN_LABEL_TOKEN))
    malformed = ~(ok_parts & ok_time)
    return df.select(
        "received_at", "routing_key", "value",
        F.concat(F.try_element_at(parts, F.lit(2)), path).alias("url"),
        F.concat_ws("/", label, base).alias("target"),
        label.alias("run_label"),
        announced.alias("announced_at"),
        malformed.alias("malformed"),
    )


def topic_filter(df: DataFrame, pattern: str = GLOBAL_GRIB_TOPIC) -> DataFrame:
    return df.where(F.col("routing_key").rlike(topic_regex(pattern)))


def land_batch(tasks_path: str, quarantine_path: str):
    """foreachBatch writer: new tasks and malformed values under the batch's own folder.

    A batch replayed after a restart finds its folder committed and writes nothing.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        tasks = batch.where("value IS NULL").select("url", "first.target", "first.run_label", "first.announced_at")
        bad = batch.where("value IS NOT NULL").select("first.received_at", "routing_key", "value")
        batch.persist()
        for rows, path in ((tasks, tasks_path), (bad, quarantine_path)):
            folder = f"{path}/batch_id={batch_id}"
            if not file_exists(spark, f"{folder}/_SUCCESS"):
                rows.write.mode("append").parquet(folder)
        batch.unpersist()

    return write


def start_landing(stream: DataFrame, landing_root: str, pattern: str = GLOBAL_GRIB_TOPIC, available_now: bool = True):
    """Start the landing query: topic filter, parse, keep the first announcement per url, land what is new.

    An announcement that comes late but was made earlier lands its task again with the earlier time.
    """
    parsed = parse_announcements(topic_filter(stream, pattern))
    bad = F.col("malformed")
    keyed = parsed.select(
        F.when(~bad, F.col("url")).alias("url"),
        F.when(bad, F.col("routing_key")).alias("routing_key"),
        F.when(bad, F.coalesce("value", F.lit(""))).alias("value"),
        *["announced_at", "target", "run_label", "received_at"],
    )
    firsts = first_by_key(keyed, ["url", "routing_key", "value"], ["announced_at", "target", "run_label", "received_at"])
    writer = (
        firsts.writeStream.outputMode("update")
        .foreachBatch(land_batch(f"{landing_root}/tasks", f"{landing_root}/quarantine"))
        .option("checkpointLocation", f"{landing_root}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def landed_tasks(spark: SparkSession, landing_root: str) -> DataFrame:
    """One task per url with its earliest announcement, as the stream's state holds them."""
    state = read_state(spark, f"{landing_root}/checkpoint")
    if state is None:
        return spark.createDataFrame([], "url string, target string, run_label string, announced_at timestamp")
    return state.where("value IS NULL").select("url", "target", "run_label", "announced_at")


#: Steps of a complete run, in hours.
RUN_STEPS = range(0, 241, 3)


def announced_files(announcements: DataFrame) -> DataFrame:
    """``run``, ``step``, ``file`` and ``announced_at`` of announcements whose file name ends in a run and a step."""
    parsed = parse_announcements(announcements).where(~F.col("malformed"))
    file = F.substring_index("url", "/", -1)
    name = r"_([0-9]{10})_P([0-9]{3})(?:\.[^.]*)?$"
    run = F.try_to_timestamp(F.regexp_extract(file, name, 1), F.lit("yyyyMMddHH"))
    step = F.regexp_extract(file, name, 2).try_cast("int")
    named = parsed.select(run.alias("run"), step.alias("step"), file.alias("file"), "announced_at")
    return named.where(F.col("run").isNotNull() & F.col("step").isin(*RUN_STEPS))


def start_arrivals(stream: DataFrame, home: str, pattern: str = GLOBAL_GRIB_TOPIC, available_now: bool = True):
    """Start following which files of each run have been announced, and when first."""
    files = first_by_key(announced_files(topic_filter(stream, pattern)), ["run", "step", "file"], ["announced_at"])
    # The state is the result; batches themselves need no output.
    writer = files.writeStream.outputMode("update").format("noop").option("checkpointLocation", f"{home}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_arrivals(spark: SparkSession, home: str) -> DataFrame:
    """Per run: its files and steps so far, and since when every step has had a file (NULL until then)."""
    files = read_state(spark, f"{home}/checkpoint")
    if files is None:
        files = spark.createDataFrame([], "run timestamp, step int, file string, announced_at timestamp")
    steps = files.groupBy("run", "step").agg(
        F.count("*").alias("n"), F.min("announced_at").alias("first_at"), F.max("announced_at").alias("last_at")
    )
    return steps.groupBy("run").agg(
        F.sum("n").alias("n_files"),
        F.count("*").alias("n_steps"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.when(F.count("*") == len(RUN_STEPS), F.max("first_at")).alias("complete_at"),
    )


def download_tasks(tasks: DataFrame, fetcher, root: str, parallelism: int) -> DataFrame:
    """Fetch each landed task's file into ``root/target`` on executors, idempotently by target path.

    ``root`` is a shared mounted folder.  An existing target is skipped, and
    a file is written under a temporary name and renamed, so a retried or
    repeated task never leaves a partial file.  ``fetcher(url) -> bytes``
    is injected.
    """
    import os

    def run(batches):
        for pdf in batches:
            status = []
            for url, target in zip(pdf["url"], pdf["target"]):
                dest = os.path.join(root, target)
                if os.path.exists(dest):
                    status.append("present")
                    continue
                os.makedirs(os.path.dirname(dest), exist_ok=True)
                tmp = f"{dest}.part-{os.getpid()}"
                with open(tmp, "wb") as fh:
                    fh.write(fetcher(url))
                os.replace(tmp, dest)
                status.append("fetched")
            yield pdf[["url", "target"]].assign(status=status)

    return tasks.select("url", "target").repartition(parallelism).mapInPandas(run, "url string, target string, status string")
