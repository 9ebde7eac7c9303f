"""XML observation parsing on documents written here (all made up for the test)."""
from __future__ import annotations

import os
import tempfile
from xml.parsers import expat

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root, normalized_rows
from tests.test_oracles import duck
from tests.test_plans import plan
from wxcast.plans import documents, station_reports
from wxcast.sources.swob import parsed


def doc(ident: dict, meas: dict | None, undeclared_prefix: bool = True) -> str:
    def el(d):
        return "".join(f'<element name="{k}" uom="x" value="{v}"/>' for k, v in d.items())

    gml = "<gml:TimeInstant><gml:timePosition>t</gml:timePosition></gml:TimeInstant>" if undeclared_prefix else ""
    result = f"<om:result><elements>{el(meas)}</elements></om:result>" if meas is not None else ""
    return (
        '<?xml version="1.0" encoding="UTF-8"?><om:ObservationCollection xmlns:om="http://example.org/om">'
        f"<om:member><om:Observation><om:metadata><set><identification-elements>{el(ident)}</identification-elements>"
        f"</set></om:metadata><om:samplingTime>{gml}</om:samplingTime>{result}</om:Observation></om:member>"
        "</om:ObservationCollection>"
    )


IDENT = {"date_tm": "2020-10-28T16:00:00.000Z", "stn_nam": "Île-Basse", "stn_elev": "187.0", "msc_id": "1004588",
         "lat": "49.8663", "long": "-75.8893", "wmo_synop_id": "77369"}


def write_docs(spark, rows):
    d = tempfile.mkdtemp(prefix="run-")
    spark.createDataFrame(rows, "path string, xml string").write.parquet(os.path.join(d, "swob_docs.parquet"))
    return d


def test_swob_ingest_rules(spark):
    rows = [
        ("a/ok.xml", doc(IDENT, {"air_temp": "MSNG", "air_temp_1": "-6.1", "mslp": "0", "stn_pres": "1000.2", "lat": "49.9"})),
        ("a/fallback.xml", doc(IDENT, {"avg_air_temp_pst1hr": "2.5", "stn_pres": "-1"})),
        ("a/none.xml", doc(IDENT, None)),
        ("a/minute-swob.xml", doc(IDENT, {"air_temp": "1.0"})),
        ("a/missing.xml", doc({k: v for k, v in IDENT.items() if k != "msc_id"}, {"air_temp": "1.0"})),
        ("a/broken.xml", doc(IDENT, {"air_temp": "1.0"})[:-40]),
    ]
    root = write_docs(spark, rows)
    out = {r.path: r for r in documents.swob_ingest(spark, root).collect()}
    assert set(out) == {"a/ok.xml", "a/fallback.xml", "a/none.xml"}
    ok = out["a/ok.xml"]
    assert (ok.air_temp, ok.temp_source, ok.mslp, ok.stn_pres) == (-6.1, "air_temp_1", None, 1000.2)
    assert ok.latitude == 49.9 and ok.station_name == "Île-Basse"
    assert str(ok.obs_time) == "2020-10-28 16:00:00"
    fb = out["a/fallback.xml"]
    assert (fb.air_temp, fb.temp_source, fb.stn_pres) == (2.5, "avg_air_temp_pst1hr", None)
    assert out["a/none.xml"].air_temp is None and out["a/none.xml"].temp_source is None


def test_key_frequency_counts_well_formed_documents(spark):
    rows = [
        ("a/1.xml", doc(IDENT, {"air_temp": "MSNG"})),
        ("a/minute-2.xml", doc(IDENT, {"air_temp": "1.0", "vis": "10"})),
        ("a/3.xml", doc(IDENT, {"air_temp": "1.0"})[:-30]),
    ]
    root = write_docs(spark, rows)
    out = {r.name: (r.n_docs, r.share) for r in documents.key_frequency(spark, root).collect()}
    assert out["air_temp"] == (2, 1.0) and out["vis"] == (1, 0.5) and out["msc_id"] == (2, 1.0)


def test_geo_export_point_is_longitude_first_as_written(spark):
    root = write_docs(spark, [("a/1.xml", doc(IDENT, {"air_temp": "3.5", "vis": "9.7"}))])
    r = documents.observation_geo_export(spark, root).first()
    assert r.geog == "POINT(-75.8893 49.8663)" and r.network == "swob" and r.air_temperature == 3.5
    assert r.visibility == 9.7 and r.wmo_synop_id == "77369"
    assert documents.observation_geo_export(spark, root).where(F.col("elevation") == 187.0).count() == 1


def _sax_maps(text):
    """Independent reading of one document: (ident, meas) maps, or None when not well-formed."""
    import xml.sax

    class H(xml.sax.ContentHandler):
        def __init__(self):
            super().__init__()
            self.stack, self.ident, self.meas = [], {}, {}

        def startElement(self, name, attrs):
            local = name.split(":")[-1]
            if local == "element" and self.stack and "name" in attrs.getNames():
                if self.stack[-1] == "identification-elements":
                    self.ident[attrs.getValue("name")] = attrs.get("value")
                elif self.stack[-1] == "elements":
                    self.meas[attrs.getValue("name")] = attrs.get("value")
            self.stack.append(local)

        def endElement(self, name):
            self.stack.pop()

    h = H()
    try:
        xml.sax.parseString(text.encode("utf-8"), h)
    except xml.sax.SAXException:
        return None
    return h.ident, h.meas


def _num(v):
    try:
        return None if v in (None, "MSNG") else float(v)
    except ValueError:
        return None


def _positive(v):
    return v if v is not None and v > 0 else None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_xml_jobs_match_an_independent_reading(spark, folder):
    import datetime as dt

    import pandas as pd

    root = os.path.join(data_root(), folder)
    docs = pd.read_parquet(os.path.join(root, "swob_docs.parquet"))
    required = ["date_tm", "stn_nam", "stn_elev", "msc_id", "lat", "long"]
    keys = ["air_temp", "air_temp_1", "avg_air_temp_pst10mts", "avg_air_temp_pst1hr"]
    want, names, n_ok = {}, {}, 0
    for path, text in zip(docs.path, docs.xml):
        maps = _sax_maps(text)
        if maps is None:
            continue
        n_ok += 1
        for k in set(maps[0]) | set(maps[1]):
            names[k] = names.get(k, 0) + 1
        if "minute" in path:
            continue
        m = {**maps[0], **maps[1]}
        if any(k not in m for k in required):
            continue
        t = next(((_num(m.get(k)), k) for k in keys if _num(m.get(k)) is not None), (None, None))
        when = m["date_tm"]
        try:
            obs = None if when == "MSNG" else dt.datetime.fromisoformat(when).astimezone(dt.timezone.utc).replace(tzinfo=None)
        except ValueError:
            obs = None
        want[path] = (None if m["msc_id"] == "MSNG" else m["msc_id"], None if m["stn_nam"] == "MSNG" else m["stn_nam"], obs,
                      _num(m["lat"]), _num(m["long"]), _num(m["stn_elev"]), t[0], t[1], _positive(_num(m.get("mslp"))), _positive(_num(m.get("stn_pres"))))
    got = {r.path: tuple(r)[1:] for r in documents.swob_ingest(spark, root).collect()}
    assert got == want
    freq = {r.name: (r.n_docs, r.share) for r in documents.key_frequency(spark, root).collect()}
    assert freq == {k: (v, pytest.approx(v / n_ok)) for k, v in names.items()}


def test_documents_are_parsed_without_python(spark):
    for job in (documents.swob_ingest, documents.key_frequency, documents.observation_geo_export):
        read = plan(job(spark, os.path.join(data_root(), "sf0.01")))
        assert "Python" not in read and "Arrow" not in read


def test_well_formed_documents_as_the_xml_parser_sees_them(spark):
    # Made-up documents, many of them broken on purpose.
    shell = (
        '<a:C xmlns="u"><a:member><a:Observation><a:metadata><set><identification-elements><element name="x" value="&lt;1"/>'
        '%s</identification-elements></set></a:metadata></a:Observation></a:member></a:C>'
    )
    whole = shell % ""
    texts = [whole, whole + "\n<!-- end -->\n", whole + "junk", whole + "<b/>", whole[:-4], shell % "<b></c>", shell % "<&>", "", "text",
             shell % '<element name="y"/>', shell % '<element name="y" name="z"/>', "<a:C/>", whole.replace("><", ">\n <"), whole + whole]
    found = {r.path: r for r in parsed(spark.createDataFrame([*enumerate(texts)], "path int, xml string")).collect()}
    for i, text in enumerate(texts):
        try:
            expat.ParserCreate().Parse(text.encode(), True)
            fine = True
        except expat.ExpatError:
            fine = False
        assert found[i].ok == fine, text
    assert [tuple(e) for e in found[9].elements] == [("x", "<1"), ("y", None)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_networks_are_stacked_unchanged(spark, folder):
    root = os.path.join(data_root(), folder)
    rows = station_reports.all_networks(spark, root)
    assert rows.columns == ["network", "station", "valid", "latitude", "longitude", "elevation", "obs_2t", "obs_prmsl"]
    want = duck(root).execute(station_reports.SURFACE_REPORTS_SQL).fetchall()
    want += [("swob", r.msc_id, r.obs_time, r.latitude, r.longitude, r.elevation, r.air_temp, r.mslp) for r in documents.swob_ingest(spark, root).collect()]
    assert normalized_rows(rows.collect(), 6) == normalized_rows(want, 6)
