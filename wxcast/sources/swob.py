"""Automatic-station XML observations.

A document holds identification elements and measurement elements, each
``<element name=... value=...>``.  Spark's own XML reader takes them apart;
everything after it (typing, fallbacks, rejects) is Column expressions too.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MISSING = "MSNG"
REQUIRED = ["date_tm", "stn_nam", "stn_elev", "msc_id", "lat", "long"]
# Temperature keys in order of preference.
TEMPERATURE_KEYS = ["air_temp", "air_temp_1", "avg_air_temp_pst10mts", "avg_air_temp_pst1hr"]

# Elements are attributes alone; documents may use prefixes that they never declare.
_ELEMENTS = "element: array<struct<_name: string, _value: string>>"
_SCHEMA = (
    "member struct<Observation: struct<"
    f"metadata: struct<`set`: struct<`identification-elements`: struct<{_ELEMENTS}>>>, result: struct<`elements`: struct<{_ELEMENTS}>>>>, "
    "_malformed string"
)
_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_malformed",
    "attributePrefix": "_",
    "ignoreNamespace": "true",
    "ignoreSurroundingSpaces": "false",
}


def _nothing_after_root(xml: Column) -> Column:
    """The reader stops behind the root element; anything but comments there breaks the document."""
    root = F.regexp_extract(xml, r"<([\w:][^\s/>]*)", 1)
    end = F.instr(xml, F.concat(F.lit("</"), root))
    return (end == 0) | F.substring(xml, end, F.length(xml)).rlike(r"^</[^>]*>(\s|<!--(?s:.*?)-->|<\?(?s:.*?)\?>)*$")


def parsed(docs: DataFrame) -> DataFrame:
    """Add ``ok``, whether a document is well-formed XML, and its ``elements``: identification, then measurements."""
    observation = F.col("_doc.member.Observation")
    parts = [
        F.coalesce(part["element"], F.array())
        for part in (observation["metadata"]["set"]["identification-elements"], observation["result"]["elements"])
    ]
    named = F.filter(F.concat(*parts), lambda e: e["_name"].isNotNull())
    return (
        docs.withColumn("_doc", F.from_xml("xml", _SCHEMA, _OPTIONS))
        .withColumn("ok", F.col("_doc").isNotNull() & F.col("_doc._malformed").isNull() & _nothing_after_root(F.col("xml")))
        .withColumn("elements", named)
        .drop("_doc")
    )


def _named(name: str) -> Column:
    return F.filter("elements", lambda e: e["_name"] == name)


def value(name: str) -> Column:
    """Value of the last element of a name, so that measurements go before identification; MSNG is NULL."""
    v = F.try_element_at(_named(name), F.lit(-1))["_value"]
    return F.when(v != MISSING, v)


def reject_reason() -> Column:
    expr = F.when(~F.col("ok"), F.lit("malformed"))
    for k in REQUIRED:
        expr = expr.when(F.size(_named(k)) == 0, F.lit(f"missing_{k}"))
    return expr


def accepted_and_rejected(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split documents (minute files skipped) into accepted and rejected with a reason."""
    d = parsed(docs.where(~F.col("path").contains("minute"))).withColumn("reason", reject_reason())
    return d.where(F.col("reason").isNull()), d.where(F.col("reason").isNotNull()).select("path", "reason")


def first_temperature() -> Column:
    """First present numeric temperature among the preferred keys, with its key."""
    return F.coalesce(
        *[F.when(value(k).try_cast("double").isNotNull(), F.struct(value(k).try_cast("double").alias("v"), F.lit(k).alias("k"))) for k in TEMPERATURE_KEYS]
    )


def positive(c: Column) -> Column:
    return F.when(c > 0, c)


# Typed measurement groups of the XML observations.
WIND_KEYS = [
    "avg_wnd_dir_10m_pst10mts", "avg_wnd_spd_10m_pst10mts", "avg_wnd_dir_10m_pst2mts", "avg_wnd_spd_10m_pst2mts",
    "avg_wnd_dir_10m_pst1hr", "avg_wnd_spd_10m_pst1hr", "max_wnd_spd_10m_pst1hr", "wnd_dir_10m_pst1hr_max_spd",
    "max_wnd_gst_spd_10m_pst10mts", "wnd_dir_10m_pst10mts_max_spd",
]
PRESSURE_KEYS = ["altmetr_setng", "mslp", "pres_tend_amt_pst3hrs", "pres_tend_char_pst3hrs", "stn_pres"]
EXTREME_KEYS = [
    "max_air_temp_pst1hr", "min_air_temp_pst1hr", "max_air_temp_pst6hrs", "min_air_temp_pst6hrs",
    "max_air_temp_pst24hrs", "min_air_temp_pst24hrs",
]


def measurement_columns() -> list[Column]:
    """Wind, pressure and temperature-extreme groups as typed columns (pressures at or below 0 are NULL)."""
    cols = [value(k).try_cast("double").alias(k) for k in WIND_KEYS]
    cols.append(value("pk_wnd_rmk").alias("pk_wnd_rmk"))
    cols += [positive(value(k).try_cast("double")).alias(k) for k in PRESSURE_KEYS]
    cols += [value(k).try_cast("double").alias(k) for k in EXTREME_KEYS]
    return cols
