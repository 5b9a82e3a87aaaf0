"""Raw position reports: the 26-field daily CSV export, its typed fix table, and loaders.

A raw report row carries every field as text.  ``select_fields`` keeps the eleven the job
reads and ``parse_fields`` types them without ever raising: unparsable values become NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelpath.functions.text import parse_double, parse_long
from keelpath.functions.times import parse_utc, utc_date

# The 26 fields of a report line, in file order: (column name, CSV header).
REPORT_FIELDS: tuple[tuple[str, str], ...] = (
    ("report_time", "# Timestamp"),
    ("mobile_type", "Type of mobile"),
    ("mmsi", "MMSI"),
    ("latitude", "Latitude"),
    ("longitude", "Longitude"),
    ("nav_status", "Navigational status"),
    ("rot", "ROT"),
    ("sog", "SOG"),
    ("cog", "COG"),
    ("heading", "Heading"),
    ("imo", "IMO"),
    ("callsign", "Callsign"),
    ("name", "Name"),
    ("ship_type", "Ship type"),
    ("cargo_type", "Cargo type"),
    ("width", "Width"),
    ("length", "Length"),
    ("fixing_device", "Type of position fixing device"),
    ("draught", "Draught"),
    ("destination", "Destination"),
    ("eta", "ETA"),
    ("data_source", "Data source type"),
    ("size_a", "Size A"),
    ("size_b", "Size B"),
    ("size_c", "Size C"),
    ("size_d", "Size D"),
)

REPORT_COLUMNS: tuple[str, ...] = tuple(name for name, _ in REPORT_FIELDS)
CSV_HEADERS: tuple[str, ...] = tuple(header for _, header in REPORT_FIELDS)

# Declared all-text schema of a report CSV; columns are bound by position, so the
# headers with blanks and '#' never have to be valid column names.
REPORT_CSV_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in REPORT_COLUMNS])

# The eleven fields the job uses: (internal name, report column).
SELECTED_FIELDS: tuple[tuple[str, str], ...] = (
    ("ts_raw", "report_time"),
    ("mobile_type", "mobile_type"),
    ("mmsi", "mmsi"),
    ("lat", "latitude"),
    ("lon", "longitude"),
    ("nav_status", "nav_status"),
    ("sog", "sog"),
    ("cog", "cog"),
    ("heading", "heading"),
    ("name", "name"),
    ("ship_type", "ship_type"),
)

# Columns of a typed fix, in table order.
FIX_COLUMNS: tuple[str, ...] = (
    "mobile_type",
    "mmsi",
    "lat",
    "lon",
    "nav_status",
    "sog",
    "cog",
    "heading",
    "name",
    "ship_type",
    "ts",
)

FIX_SCHEMA = T.StructType(
    [
        T.StructField("mobile_type", T.StringType()),
        T.StructField("mmsi", T.LongType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("nav_status", T.StringType()),
        T.StructField("sog", T.DoubleType()),
        T.StructField("cog", T.DoubleType()),
        T.StructField("heading", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("ship_type", T.StringType()),
        T.StructField("ts", T.TimestampType()),
    ]
)


# Text no report field holds.  As the reader's null marker it makes an unquoted empty
# field NULL while a quoted empty field ("") stays the empty string.
_NULL_MARKER = "\u0001"


def csv_options() -> dict[str, str]:
    """Reader options for the report CSV: headed, comma-separated, RFC 4180 quoting, an
    empty field is NULL and a quoted empty field the empty string; short lines are padded
    with NULL instead of failing."""
    return {
        "nullValue": _NULL_MARKER,
        "header": "true",
        "sep": ",",
        "quote": '"',
        "escape": '"',
        "mode": "PERMISSIVE",
        "enforceSchema": "true",
        "multiLine": "false",
    }


def read_report_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read one file, a glob or a list of report CSV files as text.

    One row per data line; the 26 fields come out under their column names plus
    ``src_file``, the name of the file the line came from.  No type is inferred.
    """
    reader = spark.read.schema(REPORT_CSV_SCHEMA).options(**csv_options())
    df = reader.csv(paths)
    return df.select(*REPORT_COLUMNS, F.col("_metadata.file_name").alias("src_file"))


def select_fields(reports: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Keep the eleven used fields under their internal names, values untouched, plus
    any columns named in ``keep``."""
    return reports.select(*[F.col(src).alias(dst) for dst, src in SELECTED_FIELDS], *keep)


def parse_fields(selected: DataFrame, fields: Sequence[str] = FIX_COLUMNS) -> DataFrame:
    """Type the selected fields, or only those named in ``fields``; the others are not read.

    ``ts`` is the report time read as ``dd/MM/yyyy HH:mm:ss`` in UTC; ``mmsi`` a decimal
    integer; positions, speed and course finite decimals.  Anything else is NULL, never an
    error, and text fields are copied verbatim.  Extra input columns are passed through.
    """
    extra = [c for c in selected.columns if c not in {name for name, _ in SELECTED_FIELDS}]
    parsed = {"mmsi": parse_long(F.col("mmsi")), "ts": parse_utc(F.col("ts_raw"))}
    parsed |= {c: parse_double(F.col(c)) for c in ("lat", "lon", "sog", "cog")}
    typed = F.struct(
        *[parsed.get(c, F.col(c)).alias(c) for c in FIX_COLUMNS if c in fields],
        *[F.col(c) for c in extra],
    )
    # The typed row comes out of a one-element generator.  Filters on typed fields then
    # stay above it and read the parsed values, instead of Catalyst substituting the
    # parsing expressions into every predicate that mentions a field.
    return selected.select(F.inline(F.array(typed)))


def typed_fixes(reports: DataFrame, keep_source: bool = False) -> DataFrame:
    """Raw report rows to typed fixes: ``select_fields`` then ``parse_fields``.

    With ``keep_source`` the ``src_file`` column is carried along."""
    return parse_fields(select_fields(reports, ("src_file",) if keep_source else ()))


def with_day(fixes: DataFrame) -> DataFrame:
    """Add ``day``, the UTC date of ``ts`` (NULL when ``ts`` is NULL)."""
    return fixes.withColumn("day", utc_date(F.col("ts")))


def ingest_report_files(spark: SparkSession, paths: str | list[str], table_path: str, mode: str = "overwrite") -> DataFrame:
    """Load report CSV files into the typed fix table, stored as Parquet partitioned by
    day, and return the stored table.  Every line gives a row; none is dropped."""
    fixes = with_day(typed_fixes(read_report_csv(spark, paths), keep_source=True))
    fixes.write.mode(mode).partitionBy("day").parquet(table_path)
    return read_fix_table(spark, table_path)


def read_fix_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Read a stored fix table; filters on ``day`` prune whole partitions."""
    return spark.read.parquet(table_path)
