"""The text pipeline: read lines, split them into tokens, count, write.

This is the word count job the server was built to run: tokens are taken the
way the JVM's ``String.split(" ")`` takes them, counted with a map-side combine,
and written as ``(word,count)`` lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.config import load, run_dir

# Pattern for one line of the text sink's output, ``(word,count)``. Tokens hold no
# CR or LF but may hold other line separators, so the dot matches every character and
# the greedy group takes everything up to the last comma.
SINK_LINE = r"(?s)^\((.*),(-?\d+)\)\z"


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files at ``path``.

    Spark's line reader ends a line at LF, CR or CRLF. Columns: ``path`` (the
    file the line came from) and ``line``.
    """
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("line")
    )


def file_lines(line: str | Column) -> Column:
    """The file lines held in one stored line that was split at LF only.

    One trailing CR (a CRLF file) is dropped, then the text is split at every
    remaining CR, keeping empty pieces. An empty line gives one empty piece.
    """
    c = F.col(line) if isinstance(line, str) else line
    return F.split(F.regexp_replace(c, r"\r\z", ""), "\r", -1)


def space_tokens(line: str | Column) -> Column:
    """Tokens of a line by the JVM's ``split(" ")`` rule.

    Leading and inner empty tokens are kept, trailing ones are dropped: an empty
    line gives one empty token and a line of only spaces gives none. Tabs,
    punctuation, case and Unicode are left as they are.
    """
    c = F.col(line) if isinstance(line, str) else line
    trimmed = F.rtrim(c)
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def split_lines(df: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per file line: the ``keep`` columns, ``part`` (from 1) and ``line``."""
    return df.select(
        *keep, F.posexplode(file_lines(line)).alias("part0", "piece")
    ).select(*keep, (F.col("part0") + 1).cast("int").alias("part"), F.col("piece").alias("line"))


def tokenize(df: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token: the ``keep`` columns, ``pos`` (from 1) and ``token``."""
    return df.select(
        *keep, F.posexplode(space_tokens(line)).alias("pos0", "tok")
    ).select(*keep, (F.col("pos0") + 1).cast("int").alias("pos"), F.col("tok").alias("token"))


def reduce_by_key(df: DataFrame, keys: list[str], value: str, op: str = "sum", name: str | None = None) -> DataFrame:
    """Fold the values of each key with ``op`` (sum, min, max, count).

    Spark aggregates each partition before the shuffle, so a key that holds a
    large share of the rows still sends one partial value per partition.
    """
    folds = {"sum": F.sum, "min": F.min, "max": F.max, "count": F.count}
    return df.groupBy(*keys).agg(folds[op](value).alias(name or value))


def redistribute(df: DataFrame, n: int, by: list[str] | None = None) -> DataFrame:
    """Spread the rows over exactly ``n`` partitions, hashing ``by`` when given."""
    return df.repartition(n, *by) if by else df.repartition(n)


def word_count(df: DataFrame, line: str = "line") -> DataFrame:
    """``(word, count)`` for every distinct token of the lines in ``df``."""
    tokens = df.select(F.explode(space_tokens(line)).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def text_sink(df: DataFrame, path: str, key: str = "word", value: str = "count", files: int | None = None) -> None:
    """Write each pair as the line ``(key,value)``; fails if ``path`` already exists.

    By default each partition writes its own file in parallel. ``files`` asks for
    that many files; the rows are shuffled into them after the upstream work, so
    only the final write is narrowed.
    """
    out = df.select(F.format_string("(%s,%d)", F.col(key), F.col(value)).alias("value"))
    if files:
        out = out.repartition(files)
    out.write.mode("errorifexists").text(path)


def read_text_sink(spark: SparkSession, path: str, key: str = "word", value: str = "count") -> DataFrame:
    """Read lines written by :func:`text_sink` back as ``(key STRING, value BIGINT)``."""
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(
        F.regexp_extract("value", SINK_LINE, 1).alias(key),
        F.regexp_extract("value", SINK_LINE, 2).cast("bigint").alias(value),
    )


# ---------------------------------------------------------------------------
# Jobs over the server's text_lines table (path, line_no, line).
# ---------------------------------------------------------------------------


def text_line_split(spark: SparkSession, folder: str) -> DataFrame:
    """Stored lines cut into file lines, so that LF, CR and CRLF all end a line."""
    lines = load(spark, folder, "text_lines")
    return split_lines(lines, keep=("path", "line_no"))


def line_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token of every file line, with its position in the line."""
    pieces = text_line_split(spark, folder)
    return tokenize(pieces, keep=("path", "line_no", "part"))


def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every token over all stored lines, repeated rows counting each time."""
    lines = load(spark, folder, "text_lines").select(F.explode(file_lines("line")).alias("line"))
    return word_count(lines)


def word_count_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The server's word count: count tokens and save them as one text file.

    The counts are computed in parallel; only the final file is written by one
    task, as the job's output is a single file. Returns the saved counts, read
    back from the file.
    """
    target = output or run_dir(spark, "word-count")
    text_sink(word_counts(spark, folder), target, files=1)
    return read_text_sink(spark, target)


def word_count_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per file and token: a fold over the composite key (path, word)."""
    lines = load(spark, folder, "text_lines").select(
        "path", F.explode(file_lines("line")).alias("line")
    )
    tokens = lines.select("path", F.explode(space_tokens("line")).alias("word"))
    return tokens.groupBy("path", "word").agg(F.count(F.lit(1)).alias("count"))


def text_lines_rebalance(spark: SparkSession, folder: str, n: int = 64) -> DataFrame:
    """All stored lines spread over ``n`` partitions, one path per partition."""
    lines = load(spark, folder, "text_lines").select("path", "line_no", "line")
    return redistribute(lines, n, ["path"])


# ---------------------------------------------------------------------------
# The same answers in DuckDB SQL over tables registered under their names.
# ---------------------------------------------------------------------------

FILE_LINES_DUCKDB = r"""
SELECT path, line_no, CAST(unnest(range(1, len(p) + 1)) AS INTEGER) AS part, unnest(p) AS line
FROM (SELECT path, line_no, string_split(regexp_replace(line, '\r$', ''), chr(13)) AS p FROM text_lines)
"""

LINE_TOKENS_DUCKDB = rf"""
WITH pieces AS ({FILE_LINES_DUCKDB}),
toks AS (
  SELECT path, line_no, part,
         CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS t
  FROM pieces
)
SELECT path, line_no, part, CAST(unnest(range(1, len(t) + 1)) AS INTEGER) AS pos, unnest(t) AS token FROM toks
"""

WORD_COUNTS_DUCKDB = rf"""
SELECT token AS word, count(*) AS count FROM ({LINE_TOKENS_DUCKDB}) GROUP BY token
"""

WORD_COUNTS_PER_FILE_DUCKDB = rf"""
SELECT path, token AS word, count(*) AS count FROM ({LINE_TOKENS_DUCKDB}) GROUP BY path, token
"""

ALL_TEXT_LINES_DUCKDB = "SELECT path, line_no, line FROM text_lines"
