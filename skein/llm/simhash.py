"""Near-duplicate documents by SimHash fingerprints and bit-sliced distance counting.

A document's 64-bit fingerprint holds the majority bits of its shingle hashes.
Two fingerprints within ``max_bits`` differing bits agree on at least two of
``max_bits + 2`` bit blocks, so only fingerprints that share two whole blocks are
compared. The comparison stores fingerprints as bit planes: one machine word holds
one bit of 64 fingerprints, and a few bitwise operations update 64 distances.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.config import load
from skein.llm.components import connected_components
from skein.llm.workspace import Workspace, free_name, one_row_each, row_identity

HASH_SEED = 42
# Fingerprints compared at once; larger buckets are dealt out as pairs of such tiles.
TILE = 1024
# Lists of fingerprints that one task compares, where there are more than every core can have.
TASK_LISTS = 50_000


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Unsigned 64-bit SimHash of a UTF-8 text, A-Z lower-cased.

    Shingles are runs of ``shingle_words`` words, repeats included; a shorter text is
    one shingle, and a text without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(shingles))
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0)
    return int(np.packbits(ones * 2 > len(shingles), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``id, print`` with the fingerprint as a signed long, for every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            prints = np.fromiter((fingerprint(t.as_py() or b"", shingle_words) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["id", "print"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(run, f"id {source.schema['id'].dataType.simpleString()}, print long")


def within_distance(prints: np.ndarray, max_bits: int) -> np.ndarray:
    """Boolean matrix telling which of the 64-bit ``prints`` differ in at most ``max_bits`` bits.

    Bit planes hold one bit of every fingerprint. Each query adds its difference
    plane to bitwise counters with carry-save steps; the counters start so that they
    overflow exactly beyond ``max_bits``. A query is abandoned once it has overflowed
    against every fingerprint but its own.
    """
    n = len(prints)
    bits = np.unpackbits(prints.astype(np.uint64).view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    padded = np.zeros((64, -(-n // 64) * 64), np.uint8)
    padded[:, :n] = bits.T
    planes = np.packbits(padded, axis=1, bitorder="little").view(np.uint64)
    flips = np.where(bits.T == 1, ~np.uint64(0), np.uint64(0))
    width = max_bits.bit_length()
    start = (1 << width) - 1 - max_bits
    active = np.arange(n)
    counters = [np.full((n, planes.shape[1]), ~np.uint64(0) if start >> i & 1 else np.uint64(0)) for i in range(width)]
    over = np.zeros((n, planes.shape[1]), np.uint64)
    over[:, -1] = ~np.uint64(0) << np.uint64(n % 64) if n % 64 else np.uint64(0)
    own = np.packbits(np.eye(n, 64 * planes.shape[1], dtype=np.uint8), axis=1, bitorder="little").view(np.uint64)
    for i in range(64):
        carry = planes[i][None, :] ^ flips[i][active][:, None]
        for k in range(width):
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
        over |= carry
        if i % 8 == 7:
            alive = undecided(over, own)
            if not alive.any():
                return np.eye(n, dtype=bool)
            if not alive.all():
                active, over, own, counters = active[alive], over[alive], own[alive], [c[alive] for c in counters]
    near = np.eye(n, dtype=bool)
    near[active] = np.unpackbits((~over).view(np.uint8), axis=1, bitorder="little")[:, :n]
    return near


def undecided(over: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Which queries may still be near a fingerprint other than their ``own``, given those they are ``over`` the distance to."""
    return (over | own != ~np.uint64(0)).any(axis=1)


def spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect the same fingerprints as all pairs within ``max_bits`` would."""
    near = within_distance(prints, max_bits)
    left = np.ones(len(prints), bool)
    links = []
    for first in np.flatnonzero(near.sum(axis=1) > 1):
        if not left[first]:
            continue
        left[first] = False
        queue = [first]
        while queue:
            found = np.flatnonzero(near[queue.pop()] & left)
            left[found] = False
            queue.extend(found)
            links.extend((int(prints[x]), int(prints[first])) for x in found)
    return links


def near_links(prints: DataFrame, max_bits: int, work: Workspace) -> DataFrame:
    """Links ``a, b`` between the distinct fingerprints in column ``print``."""
    blocks = max_bits + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [(1 << edges[i + 1]) - (1 << edges[i]) for i in range(blocks)]
    pairs = [np.array([a | b], np.uint64).view(np.int64)[0] for a, b in combinations(masks, 2)]
    keys = F.array(*(F.struct(F.lit(i).alias("pair"), F.col("print").bitwiseAND(F.lit(int(m))).alias("bits")) for i, m in enumerate(pairs)))
    keyed = prints.select("print", F.explode(keys).alias("key"))
    buckets = keyed.groupBy("key").count().where("count > 1").withColumn("tiles", F.ceil(F.col("count") / TILE).cast("int"))
    buckets = work.store("buckets", buckets.drop("count"))
    own = F.pmod(F.xxhash64("print"), F.col("tiles")).cast("int")
    tiles = keyed.join(buckets, "key").withColumn("own", own).select(
        "key", "print", F.explode(F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda t: F.struct(F.least("own", t).alias("low"), F.greatest("own", t).alias("high")))).alias("tile")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [x for row in batch.column(0) for x in spanning_links(row.values.to_numpy(zero_copy_only=False), max_bits)]
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])

    # A list holds the fingerprints of at most two tiles. They are few bytes but much work, so
    # their number, not their size, decides how many tasks share them.
    lists = buckets.agg(F.sum(F.expr("tiles * (tiles + 1L) div 2"))).first()[0] or 0
    tasks = max(prints.sparkSession.sparkContext.defaultParallelism, lists // TASK_LISTS)
    return tiles.repartition(tasks, "key", "tile").groupBy("key", "tile").agg(F.collect_list("print").alias("prints")).select("prints").mapInArrow(compare, "a long, b long")


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Each row's fingerprint and group: ``id_col, fingerprint, component_id``.

    ``fingerprint`` is 16 lower-case hex digits. ``component_id`` is the smallest id
    reachable over links of at most ``max_bits`` differing bits, the row's own
    included. A null text counts as empty; texts without words have fingerprint zero
    and are linked like any other. Null ids are ignored when the smallest is taken, and
    a group of null ids only has a null component. Repeated rows keep their place in the
    result. An empty table gives an empty result. Other columns are ignored.
    """
    work = Workspace(docs.sparkSession, "simhash")
    rows = work.store("prints", fingerprints(docs, id_col, text_col, shingle_words))
    nodes = work.store("nodes", rows.groupBy("print").agg(F.min("id").alias("low")))
    roots = connected_components(near_links(nodes, max_bits, work), work)
    rooted = nodes.join(roots, nodes["print"] == roots["node"], "left").select("print", "low", F.coalesce("root", "print").alias("root"))
    groups = rooted.join(rooted.groupBy("root").agg(F.min("low").alias("component_id")), "root")
    groups = work.store("groups", groups.select("print", "component_id"))
    return rows.join(groups, "print").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def document_simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table: three-word shingles, three bits."""
    return simhash_groups(load(spark, folder, "documents"))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, the one with the smallest doc_id.

    Columns and their order stay. Rows that share a doc_id but not the text are decided
    apart, and of repeats of one row one stays. Null and empty texts have no words and
    form one group; a null doc_id stays only if all of its group are null.
    """
    name = free_name(docs, "identity")
    rows = docs.withColumn(name, row_identity(docs))
    groups = simhash_groups(rows, id_col=name)
    return one_row_each(rows, name, groups.where(F.col(name) != F.col("component_id")), Workspace(docs.sparkSession, "simhash"))
