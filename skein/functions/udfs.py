"""User-defined functions: a scalar function callable from SQL, a custom aggregate,
a table function, and user code run over groups of rows.

All Python here runs on Arrow batches (pandas UDFs, Arrow-backed table
functions, ``applyInPandas``). The functions are shipped to executors by value,
so executors need pandas but not this package. Grouped user code never sees a
whole large group: it runs on pre-aggregated values or on bounded chunks of a
group, and Spark combines the partial results.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf, udtf

from skein.config import load
from skein.records import finished_records

cloudpickle.register_pickle_by_value(sys.modules[__name__])


# ---------------------------------------------------------------------------
# Scalar function for SQL
# ---------------------------------------------------------------------------


def mask_text(text: str | None, keep: int = 4) -> str | None:
    """``text`` with every code point but the last ``keep`` replaced by ``*``.

    Text of ``keep`` code points or fewer becomes all ``*``; null stays null.
    """
    if text is None:
        return None
    n = len(text)
    if n <= keep:
        return "*" * n
    return "*" * (n - keep) + text[n - keep :]


def mask_tokens(tokens: pd.Series) -> pd.Series:
    """Masks a batch of tokens before they are shown."""
    return tokens.map(mask_text, na_action="ignore")


def register_functions(spark: SparkSession) -> None:
    """Register the scalar functions of this module for SQL: ``mask_token(text)``."""
    spark.udf.register("mask_token", pandas_udf(mask_tokens, "string"))


def token_mask_udf(spark: SparkSession, folder: str) -> DataFrame:
    """Request tokens masked by the SQL function ``mask_token``."""
    register_functions(spark)
    requests = load(spark, folder, "instructions")
    return spark.sql("SELECT request_id, mask_token(token) AS masked FROM {requests}", requests=requests)


# ---------------------------------------------------------------------------
# Custom aggregate
# ---------------------------------------------------------------------------


def median_of_histogram(group: pd.DataFrame) -> pd.DataFrame:
    """The median of a group given as ``(value, n)`` counts.

    The middle value of the sorted values, or the mean of the two middle values
    for an even count.
    """
    h = group.sort_values("value")
    total = int(h["n"].sum())
    upto = h["n"].cumsum().to_numpy()
    values = h["value"].to_numpy()

    def at(rank: int) -> float:
        return float(values[int((upto > rank).argmax())])

    mid = total // 2
    median = at(mid) if total % 2 else (at(mid - 1) + at(mid)) / 2.0
    return pd.DataFrame({"key": [group["key"].iloc[0]], "median": [median]})


def grouped_median(df: DataFrame, key: str, value: str) -> DataFrame:
    """Exact median of ``value`` per ``key``, computed by user code per group.

    Values are first counted per key and value, so each group reaching Python
    holds its distinct values, not its rows; a key with a third of the rows
    costs no more than its number of distinct values.
    """
    hist = df.where(F.col(value).isNotNull()).groupBy(F.col(key).alias("key"), F.col(value).cast("double").alias("value")).agg(
        F.count(F.lit(1)).alias("n")
    )
    key_type = df.schema[key].dataType.simpleString()
    out = hist.groupBy("key").applyInPandas(median_of_histogram, f"key {key_type}, median double")
    return out.withColumnRenamed("key", key)


def user_median_take_udf(spark: SparkSession, folder: str) -> DataFrame:
    """Median run time of each user's finished jobs, by user code per group."""
    jobs = finished_records(load(spark, folder, "job_events")).where(F.col("take_time").isNotNull())
    return grouped_median(jobs, "user_name", "take_time").withColumnRenamed("median", "median_take")


# ---------------------------------------------------------------------------
# Table function
# ---------------------------------------------------------------------------


def split_statements(text: str | None) -> list[str]:
    """Statements of a script: pieces ending at ``;`` outside quotes and comments.

    Single and double quotes enclose literals; ``--`` and ``//`` start a comment
    that runs to the end of the line. Pieces are trimmed and empty ones dropped.
    """
    if text is None:
        return []
    pieces, start, i, n = [], 0, 0, len(text)
    quote = None
    while i < n:
        ch = text[i]
        if quote:
            if ch == quote:
                quote = None
        elif ch in ("'", '"'):
            quote = ch
        elif text.startswith("--", i) or text.startswith("//", i):
            end = text.find("\n", i)
            i = n if end < 0 else end
            continue
        elif ch == ";":
            pieces.append(text[start:i])
            start = i + 1
        i += 1
    pieces.append(text[start:])
    return [p.strip() for p in pieces if p.strip()]


STATEMENTS_SCHEMA = "stmt_no: int, statement: string, first_word: string"


class Statements:
    """One row per statement of an instruction: number from 1, text and first word."""

    def eval(self, text: str | None):
        for no, statement in enumerate(split_statements(text), start=1):
            yield no, statement, statement.split()[0].upper()


def instruction_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct instruction split into its statements by a table function."""
    spark.udtf.register("statements", udtf(Statements, returnType=STATEMENTS_SCHEMA, useArrow=True))
    requests = load(spark, folder, "instructions").distinct()
    return spark.sql(
        "SELECT r.request_id, s.stmt_no, s.statement, s.first_word "
        "FROM {requests} r, LATERAL statements(r.instruction) s",
        requests=requests,
    )


# ---------------------------------------------------------------------------
# User code over groups of rows
# ---------------------------------------------------------------------------


def map_partitions(df: DataFrame, fn, schema: str, by: list[str] | None = None) -> DataFrame:
    """Run ``fn`` over pandas batches of each partition, or over each group of ``by``."""
    if by:
        return df.groupBy(*by).applyInPandas(fn, schema)
    return df.mapInPandas(fn, schema)


FILE_CHUNK_LINES = 1 << 16

LINE_STATS_SCHEMA = "path string, lines long, blank long, crlf long, longest int, lo long, hi long, distinct_no long"


def line_stats(chunk: pd.DataFrame) -> pd.DataFrame:
    """Statistics of one chunk of a file's lines."""
    line = chunk["line"]
    return pd.DataFrame(
        {
            "path": [chunk["path"].iloc[0]],
            "lines": [len(chunk)],
            "blank": [int(line.str.fullmatch(r"[ \t\r]*").sum())],
            "crlf": [int(line.str.endswith("\r").sum())],
            "longest": [int(line.str.len().max())],
            "lo": [int(chunk["line_no"].min())],
            "hi": [int(chunk["line_no"].max())],
            "distinct_no": [int(chunk["line_no"].nunique())],
        }
    )


def file_line_stats_grouped(spark: SparkSession, folder: str, chunk_lines: int = FILE_CHUNK_LINES) -> DataFrame:
    """Per-file line statistics computed by user code.

    Each file is cut into chunks of ``chunk_lines`` consecutive line numbers;
    the user code runs per chunk and the chunk results are combined. Copies of a
    line share its line number and so its chunk, which keeps distinct line
    numbers additive across chunks. A file with a large share of all lines is
    spread over many tasks.
    """
    lines = load(spark, folder, "text_lines").select("path", "line_no", "line")
    chunked = lines.withColumn("chunk", F.floor(F.col("line_no") / F.lit(chunk_lines)))
    parts = map_partitions(chunked, line_stats, LINE_STATS_SCHEMA, by=["path", "chunk"])
    per_file = parts.groupBy("path").agg(
        F.sum("lines").alias("lines"),
        F.sum("blank").alias("blank_lines"),
        F.sum("crlf").alias("crlf_lines"),
        F.max("longest").alias("longest_line"),
        F.max("hi").alias("max_line_no"),
        F.min("lo").alias("min_line_no"),
        F.sum("distinct_no").alias("distinct_no"),
    )
    return per_file.select(
        "path", "lines", "blank_lines", "crlf_lines", "longest_line", "max_line_no",
        (F.col("max_line_no") - F.col("min_line_no") + 1 - F.col("distinct_no")).alias("gaps"),
    )


# ---------------------------------------------------------------------------
# The same answers in DuckDB SQL over tables registered under their names.
# ---------------------------------------------------------------------------

TOKEN_MASK_DUCKDB = """
SELECT request_id,
       CASE WHEN token IS NULL THEN NULL
            WHEN length(token) <= 4 THEN repeat('*', length(token))
            ELSE repeat('*', length(token) - 4) || right(token, 4) END AS masked
FROM instructions
"""

USER_MEDIAN_TAKE_DUCKDB = """
SELECT user_name, median(take_time) AS median_take
FROM (SELECT DISTINCT * FROM job_events WHERE upper(trim(job_status)) = 'FINISH' AND take_time IS NOT NULL)
GROUP BY user_name
"""

FILE_LINE_STATS_DUCKDB = r"""
SELECT path, count(*) AS lines, count_if(regexp_full_match(line, '[ \t\r]*')) AS blank_lines,
       count_if(ends_with(line, chr(13))) AS crlf_lines, CAST(max(length(line)) AS INTEGER) AS longest_line,
       max(line_no) AS max_line_no, max(line_no) - min(line_no) + 1 - count(DISTINCT line_no) AS gaps
FROM text_lines GROUP BY path
"""
