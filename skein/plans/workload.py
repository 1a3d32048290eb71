"""Reports over the SQL that clients send: which statements cost most, and which tables are out of date."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.config import cut_lineage, load
from skein.plans.sql import STATUS, register_tables, sql_pipeline
from skein.records import final_records, status

# ---------------------------------------------------------------------------
# Statement shapes
# ---------------------------------------------------------------------------

# What differs between runs of one statement, and what stands for it. The order counts:
# texts go first, as they may hold dashes and digits.
SHAPE_RULES = [
    (r"'[^']*'", "?"),  # quoted texts, across lines
    (r"--[^\n]*", ""),  # comments up to the end of the line
    (r"(?<![0-9\p{L}_])[0-9]+(?![0-9\p{L}_])", "?"),  # numbers that are no part of a name
    (r"[ \t\r\n]+", " "),
    (r"^[ ;]+|[ ;]+$", ""),
]


def statement_shape(text: str | Column) -> Column:
    """``text`` with its literals, comments and layout taken out, so that runs of one statement are equal."""
    start = F.col(text) if isinstance(text, str) else text
    return F.lower(reduce(lambda c, rule: F.regexp_replace(c, *map(F.lit, rule)), SHAPE_RULES, start))


def sql_workload_report(spark: SparkSession, folder: str) -> DataFrame:
    """How often each statement shape was requested, ran and failed, and how long it took.

    Requests and job records are reduced to one row per request before they meet, so a
    request with many records costs its join one row.
    """
    sent = load(spark, folder, "instructions")
    sent = sent.where(F.col("command_mode").isNull() | (F.lower(F.trim("command_mode")) == "sql"))
    shapes = sent.select(statement_shape("instruction").alias("shape"), "request_id").distinct()
    records = final_records(load(spark, folder, "job_events").where(F.col("request_id").isNotNull()))
    runs = records.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(status() == "ERROR").alias("failed"), F.sum("take_time").alias("total_take"), F.max("take_time").alias("max_take")
    )
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    return shapes.join(runs, "request_id", "left").groupBy("shape").agg(
        F.count("request_id").alias("requests"), total("runs"), total("failed"), total("total_take"), F.max("max_take").alias("max_take")
    )


# ---------------------------------------------------------------------------
# Tables built from others
# ---------------------------------------------------------------------------

TABLE_NAME = r"([A-Za-z0-9_]+\\.[A-Za-z0-9_]+)"

STALE_TABLES = [
    (
        "table_writes",
        rf"""SELECT lower(regexp_extract(instruction, '(?i)^\\s*insert\\s+overwrite\\s+table\\s+{TABLE_NAME}', 1)) AS table_name,
                   sent_at, request_id, instruction
            FROM instructions i
            WHERE instruction RLIKE '(?i)^\\s*insert\\s+overwrite\\s+table\\s+{TABLE_NAME}'
              AND EXISTS (SELECT 1 FROM job_events j WHERE j.request_id = i.request_id AND {STATUS.format(c="job_status")} = 'FINISH')""",
    ),
    (
        "current_writes",
        rf"""SELECT table_name, w.request_id, w.sent_at AS written_at,
                   array_remove(array_sort(array_distinct(transform(
                     regexp_extract_all(w.instruction, '(?i)\\b(from|join)\\s+{TABLE_NAME}', 2), t -> lower(t)))), table_name) AS sources
            FROM (SELECT table_name, max(struct(sent_at, request_id, instruction)) AS w FROM table_writes GROUP BY table_name)""",
    ),
    (
        "newest_sources",
        """SELECT s.table_name, max(w.written_at) AS newest_source
           FROM (SELECT table_name, explode(sources) AS source FROM current_writes) s
           JOIN current_writes w ON w.table_name = s.source GROUP BY s.table_name""",
    ),
    (
        "stale_tables",
        """SELECT table_name, request_id, written_at, sources, newest_source, coalesce(newest_source > written_at, false) AS stale
           FROM current_writes LEFT JOIN newest_sources USING (table_name)""",
    ),
]


def stale_table_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each written warehouse table, what it was last built from, and whether a source is newer."""
    register_tables(spark, folder, ("instructions", "job_events"))
    return sql_pipeline(spark, STALE_TABLES)


def fewest_steps(edges: DataFrame) -> DataFrame:
    """All pairs of different nodes that ``edges`` (``source, target``) connect, with the fewest ``steps`` between them.

    Each pass joins the paths found so far end to end, which doubles their length, so a
    chain of a thousand tables takes ten passes. Circles end like all else: when a
    pass finds no new pair and no shorter way.
    """
    paths = cut_lineage(edges.where("source != target").distinct().withColumn("steps", F.lit(1)))
    before = None
    while (now := paths.agg(F.count("*"), F.sum("steps")).first()) != before:
        before = now
        onward = paths.select(F.col("source").alias("target"), F.col("target").alias("end"), F.col("steps").alias("more"))
        longer = paths.join(onward, "target").where("source != end").select("source", F.col("end").alias("target"), (F.col("steps") + F.col("more")).alias("steps"))
        paths = cut_lineage(paths.unionByName(longer).groupBy("source", "target").agg(F.min("steps").alias("steps")))
    return paths


def table_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Every table together with those built from it, directly or through other tables."""
    register_tables(spark, folder, ("instructions", "job_events"))
    builds = sql_pipeline(spark, STALE_TABLES[:2]).select(F.explode("sources").alias("source"), F.col("table_name").alias("target"))
    return fewest_steps(builds).select(F.col("source").alias("source_table"), F.col("target").alias("dependent_table"), "steps")


# ---------------------------------------------------------------------------
# The same answers in DuckDB SQL over tables registered under their names.
# ---------------------------------------------------------------------------

SQL_WORKLOAD_DUCKDB = r"""
WITH s AS (
  SELECT DISTINCT request_id, lower(regexp_replace(regexp_replace(
    array_to_string(regexp_split_to_array(
      ' ' || regexp_replace(regexp_replace(instruction, '''[^'']*''', '?', 'g'), '--[^\n]*', '', 'g') || ' ',
      '[ \t\r\n]+'), ' '),
    '(^|[^0-9\pL_])[0-9]+([^0-9\pL_])', '\1?\2', 'g'), '^[ ;]+|[ ;]+$', '', 'g')) AS once
  FROM instructions WHERE command_mode IS NULL OR lower(trim(command_mode)) = 'sql'
), shapes AS (
  -- Neighbouring numbers share the sign between them, so a second pass finds the rest.
  SELECT request_id, regexp_replace(once, '(^|[^0-9\pL_])[0-9]+($|[^0-9\pL_])', '\1?\2', 'g') AS shape FROM s
), f AS (SELECT DISTINCT * FROM job_events WHERE upper(trim(job_status)) IN ('FINISH', 'ERROR'))
SELECT shape, count(DISTINCT s.request_id) AS requests, count(f.job_id) AS runs,
       count(*) FILTER (WHERE upper(trim(f.job_status)) = 'ERROR') AS failed,
       CAST(coalesce(sum(f.take_time), 0) AS BIGINT) AS total_take, max(f.take_time) AS max_take
FROM shapes s LEFT JOIN f USING (request_id) GROUP BY shape
"""

CURRENT_BUILDS_DUCKDB = r"""
WITH writes AS (
  SELECT lower(regexp_extract(instruction, '(?i)^\s*insert\s+overwrite\s+table\s+([a-z0-9_]+\.[a-z0-9_]+)', 1)) AS table_name, *
  FROM instructions
  WHERE regexp_matches(instruction, '(?i)^\s*insert\s+overwrite\s+table\s+[a-z0-9_]+\.[a-z0-9_]+')
    AND request_id IN (SELECT request_id FROM job_events WHERE upper(trim(job_status)) = 'FINISH')
), latest AS (
  SELECT * FROM writes QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY sent_at DESC, request_id DESC, instruction DESC) = 1
), built AS (
  SELECT table_name, request_id, sent_at AS written_at,
         list_filter(list_sort(list_distinct(list_transform(
           regexp_extract_all(instruction, '(?i)\b(from|join)\s+([a-z0-9_]+\.[a-z0-9_]+)', 2), lambda t: lower(t)))),
           lambda t: t <> table_name) AS sources
  FROM latest
)
"""

STALE_TABLES_DUCKDB = CURRENT_BUILDS_DUCKDB + r""", newest AS (
  SELECT s.table_name, max(b.written_at) AS newest_source
  FROM (SELECT table_name, unnest(sources) AS source FROM built) s JOIN built b ON b.table_name = s.source GROUP BY 1
)
SELECT table_name, request_id, written_at, sources, newest_source, coalesce(newest_source > written_at, false) AS stale
FROM built LEFT JOIN newest USING (table_name)
"""

# A shortest way passes no table twice, so none is longer than the number of built tables.
TABLE_IMPACT_DUCKDB = CURRENT_BUILDS_DUCKDB.replace("WITH", "WITH RECURSIVE", 1) + r""", edges AS (
  SELECT DISTINCT unnest(sources) AS source, table_name AS target FROM built
), ways AS (
  SELECT source, target, 1 AS steps FROM edges
  UNION
  SELECT w.source, e.target, steps + 1 FROM ways w JOIN edges e ON e.source = w.target WHERE steps < (SELECT count(*) FROM built)
)
SELECT source AS source_table, target AS dependent_table, min(steps) AS steps FROM ways WHERE source <> target GROUP BY ALL
"""
