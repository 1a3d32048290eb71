"""File formats: Parquet with schema merging, ORC, CSV, JSON lines and XML.

Readers take an explicit schema and keep malformed records aside in a corrupt
record column instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from skein.config import load, run_dir
from skein.functions.json_values import is_object, json_value, texts_are_strings
from skein.records import status

# Timestamps in text formats: ISO-8601 with microseconds and the UTC offset.
ISO_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


# ---------------------------------------------------------------------------
# Parquet and ORC
# ---------------------------------------------------------------------------


def read_parquet_merged(spark: SparkSession, path: str) -> DataFrame:
    """Parquet files of compatible schemas read as one table; missing columns are null."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def orc_round_trip(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Nested store documents written to a new ORC folder and read back."""
    docs = load(spark, folder, "doc_store")
    target = path or run_dir(spark, "orc")
    docs.write.mode("errorifexists").orc(target)
    return spark.read.schema(docs.schema).orc(target)


# ---------------------------------------------------------------------------
# CSV
# ---------------------------------------------------------------------------

# CSV dialect: RFC 4180 quoting (quotes doubled), values with delimiters, quotes or
# line breaks quoted, null as an empty field and the empty string as "".
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
    "lineSep": "\n",
    "timestampFormat": ISO_TIMESTAMP,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header in the dialect of :data:`CSV_OPTIONS`; fails if ``path`` exists."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).option("quoteAll", "false").csv(path)


# Read back, an unquoted empty field is null and a quoted one the empty string.
# The reader turns an unquoted empty field into its null marker, so the marker
# must differ from the empty string; a NUL character does not occur in text.
CSV_NULL_MARKER = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: str, corrupt: str = "_corrupt") -> DataFrame:
    """CSV with a header read against ``schema``; rows that do not fit go to ``corrupt``."""
    return (
        spark.read.options(**{k: v for k, v in CSV_OPTIONS.items() if k not in ("emptyValue", "nullValue")})
        .option("nullValue", CSV_NULL_MARKER)
        .option("emptyValue", "")
        .option("multiLine", "true")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", corrupt)
        .schema(f"{schema}, {corrupt} STRING")
        .csv(path)
    )


INSTRUCTIONS_SCHEMA = (
    "request_id BIGINT, sent_at TIMESTAMP, engine_id INT, user_name STRING, command_mode STRING, "
    "instruction STRING, variables STRING, token STRING"
)


def csv_round_trip(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """The request log exported to CSV with a header and read back with its schema."""
    requests = load(spark, folder, "instructions")
    target = path or run_dir(spark, "csv")
    write_csv(requests, target)
    back = read_csv(spark, target, INSTRUCTIONS_SCHEMA)
    return back.select(*requests.columns)


# ---------------------------------------------------------------------------
# JSON
# ---------------------------------------------------------------------------

INDEX_SOURCE_READ_SCHEMA = "title STRING, lang STRING, views BIGINT, published STRING, tags ARRAY<STRING>"


def read_json_lines(spark: SparkSession, path: str, schema: str, corrupt: str = "corrupt") -> DataFrame:
    """JSON lines read against ``schema``, one row per line.

    A line that is not one valid JSON object, or holds a field of the wrong type, is
    kept whole in ``corrupt`` and its parsed fields are null; ``corrupt`` is null for
    good lines. An empty line is no object either.
    """
    kind = StructType.fromDDL(schema)
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": corrupt}
    parsed = F.from_json("value", StructType([*kind.fields, StructField(corrupt, StringType())]), options)
    lines = spark.read.text(path).select("value", json_value(F.col("value")).alias("json"), parsed.alias("row"))
    good = is_object("json") & texts_are_strings(F.col("json"), kind) & F.col("row")[corrupt].isNull()
    checked = lines.select("value", "row", good.alias("good"))
    fields = [F.when(F.col("good"), F.col("row")[c]).alias(c) for c in kind.names]
    return checked.select(*fields, F.when(~F.col("good"), F.col("value")).alias(corrupt))


def json_export(df: DataFrame, path: str | None = None) -> DataFrame:
    """Each row as a JSON object, with the table's JSON schema beside it.

    Null values are written as JSON null and timestamps as ISO-8601 text with
    microseconds, so parsing ``json`` with ``schema`` gives the row back. When
    ``path`` is given the JSON lines are also written there.
    """
    options = {"ignoreNullFields": "false", "timestampFormat": ISO_TIMESTAMP}
    out = df.select(F.to_json(F.struct(*df.columns), options).alias("json"), F.lit(df.schema.json()).alias("schema"))
    if path:
        out.select("json").write.mode("errorifexists").text(path)
    return out


def result_json_export(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Finished job replies rendered as JSON objects with their schema."""
    jobs = load(spark, folder, "job_events")
    return json_export(jobs.where(status() == "FINISH"), path)


# ---------------------------------------------------------------------------
# XML
# ---------------------------------------------------------------------------

# Store documents as XML: <doc id="..."><name/><city/><order key="..." total="..."/>...</doc>
XML_DOC_SCHEMA = "_id BIGINT, name STRING, city STRING, order ARRAY<STRUCT<_key: BIGINT, _total: DOUBLE>>"


def write_xml_docs(docs: DataFrame, path: str) -> None:
    """Store documents written as XML elements ``doc``; null values are left out."""
    shaped = docs.select(
        "_id",
        "name",
        F.col("profile.city").alias("city"),
        F.transform("orders", lambda o: F.struct(o["order_key"].alias("_key"), o["total"].alias("_total"))).alias("order"),
    )
    shaped.write.mode("errorifexists").format("xml").option("rowTag", "doc").option("rootTag", "docs").save(path)


def read_xml(spark: SparkSession, path: str, row_tag: str, schema: str) -> DataFrame:
    """One row per ``row_tag`` element; attributes are fields prefixed with ``_``.

    Surrounding white space in text and attributes is kept as written.
    """
    return (
        spark.read.format("xml")
        .option("rowTag", row_tag)
        .option("mode", "PERMISSIVE")
        .option("ignoreSurroundingSpaces", "false")
        .schema(schema)
        .load(path)
    )


def xml_doc_summary(docs: DataFrame) -> DataFrame:
    """Per XML document: id, name, city, number of orders and their total."""
    totals = F.filter(F.transform("order", lambda o: o["_total"]), lambda t: t.isNotNull())
    return docs.select(
        "_id",
        "name",
        "city",
        F.when(F.col("order").isNotNull(), F.size("order")).otherwise(F.lit(0)).cast("int").alias("n_orders"),
        F.when(F.size(totals) > 0, F.aggregate(totals, F.lit(0.0), lambda acc, t: acc + t)).alias("sum_total"),
    )


# ---------------------------------------------------------------------------
# The same answers in DuckDB SQL over tables registered under their names.
# ---------------------------------------------------------------------------

ALL_INSTRUCTIONS_DUCKDB = "SELECT * FROM instructions"

ALL_DOC_STORE_DUCKDB = "SELECT * FROM doc_store"

MERGED_JOB_FILES_DUCKDB = """
SELECT job_id, event_time, job_status,
       CASE WHEN upper(trim(job_status)) = 'RUNNING' THEN NULL ELSE take_time END AS take_time,
       CASE WHEN upper(trim(job_status)) = 'RUNNING' THEN NULL ELSE success END AS success
FROM job_events
"""

XML_DOC_SUMMARY_DUCKDB = """
SELECT _id, name, profile.city AS city, CAST(coalesce(len(orders), 0) AS INTEGER) AS n_orders,
       list_sum(list_filter(list_transform(orders, lambda o: o.total), lambda t: t IS NOT NULL)) AS sum_total
FROM doc_store
"""
