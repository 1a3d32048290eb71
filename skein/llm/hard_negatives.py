"""Hard negatives for contrastive training, mined by a secondary sort.

A hard negative is a row of another label that scores nearly as high against an anchor
as one of the anchor's own positives does. Every pair of an anchor and another row
carries the key (anchor, descending score, id). Pairs are dealt by anchor and sorted
by that key, so one pass over a partition meets an anchor's best rows first: each
positive opens a window of scores, and each negative that falls into open windows is
emitted there. The pass remembers a few open windows, never an anchor's rows.

Blocks of anchors are scored against blocks of all rows. A first scoring finds the
positives. The second knows their windows, and so sends on only the pairs that can
still be among the best of a window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.llm.workspace import Workspace

BLOCK_ROWS, BLOCK_ANCHORS = 8192, 4096
# Anchors whose scores are held at once.
SCORED = 256
PAIR = "anchor_id long, score long, negative boolean, other_id long"
MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def _stacked(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as the rows of a matrix, filled up with zeros."""
    lengths = vectors.combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in vectors.chunks])
    return out


def _scores(anchors: pa.Table, rows: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Exact inner products with all ``rows``, anchor by anchor."""
    width = max(1, *(int(v.value_lengths().to_numpy(zero_copy_only=False).max(initial=0)) for t in (anchors, rows) for v in t["vector"].chunks))
    asked, others = _stacked(anchors["vector"], width), _stacked(rows["vector"], width)
    largest = np.abs(asked).max(initial=0) * np.abs(others).max(initial=0) * width
    kind = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else object  # exact in each
    asked, others = (m.astype(np.int64).astype(kind) for m in (asked, others))
    for at in range(0, len(asked), SCORED):
        yield from enumerate((asked[at : at + SCORED] @ others.T).astype(np.int64), at)


def best(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores in order, ties to the smaller id."""
    places = np.arange(len(scores))
    if len(scores) > count:
        places = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
    return places[np.lexsort((ids[places], -scores[places]))][:count]


def _pairs(anchors: pa.Table, found: list[tuple[int, np.ndarray, np.ndarray]], negative: bool) -> pa.Table:
    ids = anchors["vec_id"].to_numpy()
    sizes = [len(others) for _, others, _ in found]
    flat = lambda parts: np.concatenate([np.zeros(0, np.int64), *parts])
    columns = [np.repeat(ids[[at for at, *_ in found]], sizes) if found else flat([]), flat(s for *_, s in found), np.full(sum(sizes), negative), flat(o for _, o, _ in found)]
    return pa.table(columns, ["anchor_id", "score", "negative", "other_id"])


def near_positives(count: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Finds each anchor's ``count`` best rows of its own label within a block."""

    def find(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found, own, others = [], anchors["label"].to_numpy(), rows["label"].to_numpy()
        for label in np.intersect1d(own, others):
            asked, places = np.flatnonzero(own == label), np.flatnonzero(others == label)
            same = rows.take(places)
            ids = same["vec_id"].to_numpy()
            for at, scores in _scores(anchors.take(asked), same):
                apart = np.flatnonzero(ids != anchors["vec_id"][int(asked[at])].as_py())
                top = apart[best(ids[apart], scores[apart], count)]
                found.append((asked[at], ids[top], scores[top]))
        return _pairs(anchors, found, False)

    return find


def near_negatives(count: int, low: int, high: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Finds, within a block, the ``count`` best rows of other labels for every window of an anchor."""

    def find(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found, own, others = [], anchors["label"].to_numpy(), rows["label"].to_numpy()
        ids, windows = rows["vec_id"].to_numpy(), anchors["positives"].to_pylist()
        for at, scores in _scores(anchors, rows):
            unlike = np.flatnonzero(others != own[at])
            scaled, kept = 100 * scores[unlike], set()
            for positive in set(windows[at]):
                inside = unlike[(scaled >= low * positive) & (scaled <= high * positive)]
                kept.update(inside[best(ids[inside], scores[inside], count)].tolist())
            places = np.array(sorted(kept), np.int64)
            found.append((at, ids[places], scores[places]))
        return _pairs(anchors, found, True)

    return find


def emit_windows(positives: int, negatives: int, low: int, high: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Reads pairs in the order of their keys and emits each window's first ``negatives``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, opened, windows = None, 0, []
        for batch in batches:
            mined = []
            for current, score, negative, other in zip(*(c.to_pylist() for c in batch.columns)):
                if current != anchor:
                    anchor, opened, windows = current, 0, []
                if not negative:
                    if opened < positives:
                        opened += 1
                        windows.append([other, score, 0])
                    continue
                windows = [w for w in windows if w[2] < negatives and low * w[1] <= 100 * score]
                for window in windows:
                    if 100 * score <= high * window[1]:
                        window[2] += 1
                        mined.append((anchor, window[0], window[2], other, window[1], score))
            columns = list(zip(*mined)) or [()] * 6
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, kinds)), [c.split()[0] for c in MINED.split(", ")])

    return run


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95
) -> DataFrame:
    """The best ``negatives`` rows of other labels for every anchor and each of its positives.

    ``vectors`` has ``vec_id``, ``label`` (whole numbers) and ``vector`` (an array of
    whole numbers). Rows for which ``is_anchor`` holds are anchors. An anchor's positives
    are the ``positives`` other rows of its label with the highest inner products. A
    negative's score lies between ``low`` and ``high`` per cent of the positive's, both
    included. Ties go to the smaller ``vec_id``. Returns ``anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score``.

    Rows with a null in any of the three columns take no part. Of rows that repeat a
    ``vec_id`` the one with the smallest label, then vector, counts. A shorter vector is
    zero beyond its end. All rows are returned where there are fewer than asked for. An
    empty table gives an empty result, and other columns are ignored.
    """
    work = Workspace(vectors.sparkSession, "hard-negatives")
    known = vectors.select(F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), "vector").alias("row"), is_anchor.alias("anchor"))
    known = known.where("vec_id is not null and row.label is not null and row.vector is not null")
    rows = work.store("rows", known.groupBy("vec_id").agg(F.min("row").alias("row"), F.max("anchor").alias("anchor")).select("vec_id", "row.*", "anchor"))
    count, asked = rows.agg(F.count("*"), F.count_if("anchor")).first()
    blocks, anchor_blocks = max(1, -(-count // BLOCK_ROWS)), max(1, -(-asked // BLOCK_ANCHORS))
    own = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    def scored(anchors: DataFrame, find: Callable[[pa.Table, pa.Table], pa.Table]) -> DataFrame:
        left = anchors.withColumn("part", own(anchor_blocks)).withColumn("block", every(blocks))
        right = rows.drop("anchor").withColumn("block", own(blocks)).withColumn("part", every(anchor_blocks))
        empty = _pairs(pa.table({"vec_id": pa.array([], pa.int64())}), [], False)
        either = lambda a, b: find(a, b) if a.num_rows and b.num_rows else empty
        return left.groupBy("part", "block").cogroup(right.groupBy("part", "block")).applyInArrow(either, PAIR)

    anchors = rows.where("anchor").drop("anchor")
    first = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "other_id")
    near = scored(anchors, near_positives(positives)).withColumn("place", F.row_number().over(first)).where(F.col("place") <= positives)
    near = work.store("positives", near.drop("place"))
    windows = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("score").alias("positives"))
    anchors = work.store("anchors", anchors.join(windows, "vec_id"))
    pairs = near.unionByName(scored(anchors, near_negatives(negatives, low, high)))
    # At equal scores a positive comes first, as its window may take that very score.
    in_order = pairs.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "negative", "other_id")
    return in_order.mapInArrow(emit_windows(positives, negatives, low, high), MINED)
