"""Who a vessel is: the identity and size it most often transmitted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelpath.functions.text import parse_double

#: Register column, and the report field that it comes from.
TEXTS = {"imo": "imo", "callsign": "callsign", "ship_type": "ship_type"}
SIZES = {
    "length_m": "length", "width_m": "width",
    "to_bow_m": "size_a", "to_stern_m": "size_b", "to_starboard_m": "size_c", "to_port_m": "size_d",
}
NO_VALUE = ("", "UNKNOWN", "UNDEFINED")


def vessel_register(reports: DataFrame) -> DataFrame:
    """One row per vessel (``mmsi``): ``n_reports``, and of each field of ``TEXTS`` and ``SIZES``
    the most frequent value, in a tie the smallest.

    Texts count without outer spaces and in upper case, sizes as numbers from 0.  Vessels send the
    same identity again and again, so the reports are first counted by it; fields are taken apart
    only then, and a vessel with many reports is light.
    """
    text = lambda c: F.upper(F.trim(F.col(c)))
    values: dict[str, Column] = {name: F.when(~text(c).isin(*NO_VALUE), text(c)) for name, c in TEXTS.items()}
    values |= {name: F.when(parse_double(F.col(c)) >= 0, parse_double(F.col(c))) for name, c in SIZES.items()}
    sent = reports.select("mmsi", *[v.alias(name) for name, v in values.items()])
    identities = sent.groupBy(*sent.columns).agg(F.count("*").alias("n"))

    none = {"text": F.lit(None).cast("string"), "size": F.lit(None).cast("double")}
    part = lambda name, **value: F.struct(F.lit(name).alias("field"), *[(none | value)[k].alias(k) for k in none])
    parts = [part("n_reports"), *[part(c, text=F.col(c)) for c in TEXTS], *[part(c, size=F.col(c)) for c in SIZES]]
    fields = identities.select("mmsi", "n", F.inline(F.array(*parts)))
    counts = fields.groupBy("mmsi", "field", "text", "size").agg(F.sum("n").alias("n"))
    given = counts.where("field = 'n_reports' OR text IS NOT NULL OR size IS NOT NULL")
    best = lambda name, kind: F.min(F.when(F.col("field") == name, F.struct(-F.col("n"), F.col(kind).alias("value"))))["value"].alias(name)
    return given.groupBy("mmsi").agg(
        F.max(F.when(F.col("field") == "n_reports", F.col("n"))).alias("n_reports"),
        *[best(c, "text") for c in TEXTS],
        *[best(c, "size") for c in SIZES],
    )
