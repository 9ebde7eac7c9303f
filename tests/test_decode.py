"""Distributed decoding, document reading, download landing and grouping-set scores."""
from __future__ import annotations

import datetime as dt
import io
import json
import os
import tarfile
import tempfile

from pyspark.sql import functions as F

from wxcast.plans.verification import scores_by_dimensions
from wxcast.sources.decode import decode_archives, decode_files, read_documents
from wxcast.sources.grid import MESSAGES_SCHEMA
from wxcast.streaming.notifications import download_tasks


def json_decoder(path, data):
    """Stand-in decoder for the test: one JSON message per line."""
    for line in data.decode().splitlines():
        m = json.loads(line)
        m["forecast_time"] = dt.datetime.fromisoformat(m["forecast_time"])
        yield m


def fake_message(no, name):
    # A made-up decoded grid message for the test.
    return json.dumps({"message_no": no, "forecast_time": "2020-11-26T00:00:00", "step_id": 1, "short_name": name,
                       "level_type": "surface", "level": 0, "units": "K",
                       "geometry": {"lat0": 45.0, "lon0": 283.0, "dlat": 1.0, "dlon": 1.0, "ny": 1, "nx": 2},
                       "values": [1.0, 2.0]})


def test_decode_files_and_archives(spark):
    d = tempfile.mkdtemp(prefix="run-")
    body = "\n".join([fake_message(1, "2t"), fake_message(2, "xx")]).encode()
    for i in range(3):
        with open(os.path.join(d, f"f{i}.grib2"), "wb") as fh:
            fh.write(body)
    msgs = decode_files(spark, os.path.join(d, "*.grib2"), json_decoder, selector=lambda m: m["short_name"] != "xx")
    assert msgs.schema == MESSAGES_SCHEMA
    assert msgs.count() == 3 and msgs.select("path").distinct().count() == 3
    arch = os.path.join(d, "a.tar")
    with tarfile.open(arch, "w") as tar:
        for i in range(2):
            info = tarfile.TarInfo(f"run/m{i}.grib2")
            info.size = len(body)
            tar.addfile(info, io.BytesIO(body))
    am = decode_archives(spark, arch, json_decoder)
    assert am.count() == 4 and am.where(F.col("path").endswith("::run/m1.grib2")).count() == 2


def test_read_documents(spark):
    d = tempfile.mkdtemp(prefix="run-")
    with open(os.path.join(d, "a.xml"), "w", encoding="utf-8") as fh:
        fh.write("<a>Île</a>")
    r = read_documents(spark, os.path.join(d, "*.xml")).first()
    assert r.xml == "<a>Île</a>" and r.path.endswith("a.xml")


def test_download_tasks_are_idempotent(spark):
    root = tempfile.mkdtemp(prefix="run-")
    tasks = spark.createDataFrame([("http://h/p/f1.grib2", "2020112600/f1.grib2"), ("http://h/p/f2.grib2", "2020112600/f2.grib2")],
                                  "url string, target string")
    first = sorted(r.status for r in download_tasks(tasks, lambda url: url.encode(), root, 2).collect())
    again = sorted(r.status for r in download_tasks(tasks, lambda url: url.encode(), root, 2).collect())
    assert first == ["fetched", "fetched"] and again == ["present", "present"]
    with open(os.path.join(root, "2020112600", "f1.grib2"), "rb") as fh:
        assert fh.read() == b"http://h/p/f1.grib2"


def test_scores_by_dimensions_in_one_scan(spark):
    rows = spark.createDataFrame([("A", 1, 1.0), ("A", 2, -1.0), ("B", 1, 3.0)], "station string, step_id int, error double")
    out = scores_by_dimensions(rows, [["step_id"], ["station"]]).collect()
    by = {(r.station, r.step_id): (r.n, r.bias) for r in out}
    assert by[(None, 1)] == (2, 2.0) and by[("A", None)] == (2, 0.0) and by[("B", None)] == (1, 3.0)


def test_fetch_requests_retry_and_keep_raw_text(spark):
    from wxcast.sources.metar import fetch_with_retry, fetch_requests

    calls = []

    def flaky(query):
        calls.append(query)
        return (503, "busy") if len(calls) < 3 else (200, "station,valid\n")

    assert fetch_with_retry(flaky, "q", sleep=lambda s: None) == (200, "station,valid\n", 3)
    assert fetch_with_retry(lambda q: (429, "slow"), "q", sleep=lambda s: None) == (429, "slow", 5)
    plan = spark.createDataFrame([("S1", "station=S1"), ("S2", "station=S2")], "station string, query string")
    out = fetch_requests(plan, lambda q: (200, f"body of {q}"), parallelism=2, sleep=lambda s: None).collect()
    assert sorted((r.station, r.http_status, r.body, r.attempts) for r in out) == [
        ("S1", 200, "body of station=S1", 1), ("S2", 200, "body of station=S2", 1)]
