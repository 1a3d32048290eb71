"""Passages that documents share, exactly or with small edits.

Each text is reduced to seeds: of every window of word sequences, the one with the
smallest hash. A seed that several documents hold ties each of them to the first, so
a passage in a third of all documents gives one row a seed and document. Where
neighbouring seeds lead to different places, no earlier text need hold the whole
passage; there, documents are also tied to the first that holds the same neighbours. The
matches of two documents are chained in order, with gap costs, through a Fenwick tree,
and each chain is aligned word by word and cut where the texts are unlike, to find the
passages' ends and their similarity.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.config import load
from skein.llm.workspace import Workspace

SEED_WORDS, WINDOW = 5, 16
SHINGLE_WORDS, SIMILARITY, PASSAGE_WORDS = 5, 0.8, 50
# Cost of a word between two matches, on either side; a match is worth its words.
GAP_COST = 0.05
# Seeds taken on either side of a seam, a place where a text's first holder changes.
REACH = (1, 2, 3)
# Word hashes a worker remembers before it starts afresh.
REMEMBERED = 500_000
# Odd factor that spreads hashes over all 64 bits.
MIXER = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words, each worked out when it is first looked up."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def seeds(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and positions of a text's seeds, given its words' 64-bit hashes.

    Any run of ``SEED_WORDS + WINDOW - 1`` equal words in two texts has a common seed.
    """
    n = len(words) - SEED_WORDS + 1
    if n < 1:
        return np.empty(0, np.int64), np.empty(0, np.int32)
    hashes = np.zeros(n, np.uint64)
    for i in range(SEED_WORDS):
        hashes = hashes * MIXER + words[i : i + n]
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(32)
    # The first smallest hash of every window, from those of two windows half as wide.
    least, at, width = hashes, np.arange(n), 1
    while width < min(WINDOW, n):
        step = min(width, min(WINDOW, n) - width)
        at = np.where(least[step:] < least[:-step], at[step:], at[:-step])
        least, width = hashes[at], width + step
    at = at[np.concatenate([[True], at[1:] != at[:-1]])]
    return hashes[at].view(np.int64), at.astype(np.int32)


def chains(matches: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """Matches ``(at, other_at)`` joined into chains that rise in both texts, best first.

    The Fenwick tree holds, by position in the other text, the best chain that ends
    before it, so each match finds its best predecessor in logarithmic time.
    """
    matches = sorted(set(matches))
    others = sorted({b for _, b in matches})
    tree: list[tuple[float, int]] = [(-1.0, -1)] * (len(others) + 1)
    scores, before, group, pending = [], [], 0, []
    for i, (a, b) in enumerate(matches):
        if a != matches[group][0]:  # matches at one position can't follow each other
            for j in pending:
                entry = (scores[j] + GAP_COST * sum(matches[j]), j)
                k = bisect_left(others, matches[j][1]) + 1
                while k < len(tree):
                    tree[k] = max(tree[k], entry)
                    k += k & -k
            group, pending = i, []
        k, best = bisect_left(others, b), (-1.0, -1)
        while k:
            best = max(best, tree[k])
            k -= k & -k
        gain = best[0] - GAP_COST * (a + b) if best[1] >= 0 else 0
        scores.append(SEED_WORDS + max(0, gain))
        before.append(best[1] if gain > 0 else -1)
        pending.append(i)
    used, out = set(), []
    for i in sorted(range(len(matches)), key=lambda i: -scores[i]):
        chain = []
        while i >= 0 and i not in used:
            used.add(i)
            chain.append(matches[i])
            i = before[i]
        if len(chain) > 1:
            out.append(chain[::-1])
    return out


def seams(at: np.ndarray, hashes: np.ndarray, sources: list, source_at: np.ndarray) -> list[tuple[int, int, int]]:
    """Keys ``key, at, last_at`` for the runs of seeds across each place where a text leaves its source.

    The seeds are in text order. Texts that share the words around a seam have equal
    keys, whichever earlier texts hold the parts.
    """
    out, steps, source_steps = [], np.diff(at), np.diff(source_at)
    for i in range(len(at) - 1):
        if steps[i] > WINDOW or steps[i] == source_steps[i] and sources[i] == sources[i + 1]:
            continue
        for reach in REACH:
            low, high = i + 1 - reach, i + 1 + reach
            if low >= 0 and high <= len(at) and steps[low : high - 1].max() <= WINDOW:
                out.append((xxhash.xxh64_intdigest(hashes[low:high].tobytes()) - 2**63, int(at[low]), int(at[high - 1])))
    return out


def _extended(runs: list[tuple[int, int]]) -> int:
    """Words by which two texts stay alike, given their runs of equal words from here on.

    A differing word costs as much as four equal ones.
    """
    value = best = reach = end = 0
    for start, stop in runs:
        value += stop - start - 4 * (start - end)
        end = stop
        if value > best:
            best, reach = value, stop
    return reach


def straight(chain: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """Stretches ``(at, other_at, words)`` of a chain on which both texts advance alike."""
    out = []
    for a, b in chain:
        if out and a - out[-1][0] == b - out[-1][1]:
            out[-1] = (*out[-1][:2], a - out[-1][0] + SEED_WORDS)
        else:
            out.append((a, b, SEED_WORDS))
    return out


def equal_runs(a: np.ndarray, b: np.ndarray, stretches: list[tuple[int, int, int]]) -> np.ndarray:
    """Runs ``at, other_at, words`` of equal words on and around a chain's stretches, in order and apart."""
    runs, p, q = [], 0, 0
    for i, (x, y, n) in enumerate(stretches):
        late = max(0, p - x, q - y)
        x, y, n = x + late, y + late, n - late
        if n <= 0:
            continue
        next_x, next_y = stretches[i + 1][:2] if i + 1 < len(stretches) else (len(a), len(b))
        back, ahead = min(x - p, y - q), n + max(0, min(next_x - x, next_y - y) - n)
        same = a[x - back : x + ahead] == b[y - back : y + ahead]
        # Positions of equal words relative to the stretch, as starts and ends by turns.
        edges = (np.flatnonzero(same[1:] != same[:-1]) + (1 - back)).tolist()
        edges = [-back] * bool(same[0]) + edges + [ahead] * bool(same[-1])
        equal = list(zip(edges[::2], edges[1::2]))
        first = -_extended([(max(0, -stop), -start) for start, stop in reversed(equal) if start < 0])
        last = n + _extended([(max(0, start - n), stop - n) for start, stop in equal if stop > n])
        for start, stop in equal:
            start, stop = max(start, first), min(stop, last)
            if stop - start >= SHINGLE_WORDS:
                runs.append((x + start, y + start, stop - start))
                p, q = x + stop, y + stop
    return np.array(runs, np.int64).reshape(-1, 3)


def _shingles(words: np.ndarray) -> np.ndarray:
    """One number for every run of ``SHINGLE_WORDS`` words, equal for equal runs."""
    out = np.zeros(max(0, len(words) - SHINGLE_WORDS + 1), np.uint64)
    for i in range(SHINGLE_WORDS):
        out = out * MIXER + words[i : i + len(out)]
    return out


def aligned(a: np.ndarray, b: np.ndarray, stretches: list[tuple[int, int, int]], words: int, similarity: float) -> list[tuple[int, int, int, int, float]]:
    """Passages on a chain: their ends in both texts and their similarity.

    The chain is cut where ``words`` words and more are unlike. Of each piece, the
    longest part that is similar enough is a passage, and so on with what is left on
    either side, so a run of ``words`` equal words is always part of a passage.
    """
    runs = equal_runs(a, b, stretches)
    if not len(runs) or runs[-1, 0] + runs[-1, 2] - runs[0, 0] < words:
        return []
    x, y, n = runs.T
    if len(runs) == 1:
        return [(int(x[0]), int(x[0] + n[0]), int(y[0]), int(y[0] + n[0]), 1.0)]
    shingles_a, shingles_b = _shingles(a), _shingles(b)
    held = lambda shingles, start, stop: set(shingles[start : max(start, stop - SHINGLE_WORDS + 1)].tolist())
    # A shared shingle adds to the score what keeps a sum of zero at the wanted similarity.
    gaps, cuts = [0.0], [0]
    ends = zip((x + n).tolist(), (y + n).tolist(), x[1:].tolist(), y[1:].tolist())
    for i, (a_end, b_end, a_next, b_next) in enumerate(ends, 1):
        own = held(shingles_a, a_end - SHINGLE_WORDS + 1, a_next + SHINGLE_WORDS - 1)
        other = held(shingles_b, b_end - SHINGLE_WORDS + 1, b_next + SHINGLE_WORDS - 1)
        both = len(own & other)
        gaps.append((1 + similarity) * both - similarity * (len(own) + len(other)))
        if max(a_next - a_end, b_next - b_end) >= words and 2 * both < max(len(own), len(other)):
            cuts.append(i)
    gaps = np.array(gaps)
    gains = (1 - similarity) * (n - SHINGLE_WORDS + 1)
    after = np.cumsum(gains + gaps)
    before = after - gains

    found, parts = [], list(zip(cuts, [*cuts[1:], len(runs)]))
    while parts:
        low, high = parts.pop()
        if low >= high:
            continue
        # For each last run, the earliest first run from which the score is not below zero.
        first = low + np.searchsorted(-np.minimum.accumulate(before[low:high]), -after[low:high] - 1e-9)
        lengths = x[low:high] + n[low:high] - x[first]
        last = int(lengths.argmax())
        if lengths[last] < words:
            continue
        first, last = int(first[last]), low + last
        a_from, a_to, b_from, b_to = (int(v) for v in (x[first], x[last] + n[last], y[first], y[last] + n[last]))
        own, other = held(shingles_a, a_from, a_to), held(shingles_b, b_from, b_to)
        both = len(own & other)
        alike = both / max(1, len(own) + len(other) - both)
        if alike >= similarity:
            found.append((a_from, a_to, b_from, b_to, alike))
            parts += [(low, first), (last + 1, high)]
        else:  # shingles that repeat count once, so the score can be too high
            middle = first + 1 + int(gaps[first + 1 : last + 1].argmin())
            parts += [(low, middle), (middle, high)]
    return found


def joined_with_first(rows: DataFrame, first: DataFrame, key: str, work: Workspace, name: str) -> DataFrame:
    """``rows`` joined with the one row that ``first`` has for a key; ``first`` counts the key's ``holders``.

    Keys that each hold more than a thousandth of all holders are fewer than a thousand.
    Their rows stay where they are and meet a broadcast copy, so no task gets all rows of
    a common passage.
    """
    first = work.store(name, first)
    total = first.agg(F.sum("holders")).first()[0] or 0
    often, seldom = (first.where(test).drop("holders") for test in (F.col("holders") > total / 1000, F.col("holders") <= total / 1000))
    apart = rows.join(F.broadcast(often.select(key)), key, "left_anti").join(seldom, key)
    return rows.join(F.broadcast(often), key).unionByName(apart)


def shared_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = PASSAGE_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """Passages of at least ``words`` words that a document shares with an earlier one.

    One row per passage: ``id_col, start_word, end_word, source_id, source_start,
    source_end, similarity``. The source is the document with the smallest id that
    holds the passage or, where only parts of it are in earlier documents, the first
    with the same words across them; it has no row of its own for it. Positions count words,
    A-Z lower-cased, ends exclusive; similarity is the Jaccard index of five-word
    shingles. Null and short texts share nothing, rows with a null id take no part, and
    rows that repeat an id don't match each other. An empty table gives an empty
    result. Other columns are ignored.
    """
    work = Workspace(docs.sparkSession, "passages")
    source = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            codes, hashes, places = [], [], []
            for text in batch.column(1):
                tokens = (text.as_py() or "").encode().lower().split()
                if len(known) >= REMEMBERED:
                    known.clear()
                values = np.array(list(map(known.__getitem__, tokens)), np.uint64)
                picked, at = seeds(values)
                codes.append((values >> np.uint64(48)).astype("<u2").tobytes())
                hashes.append(picked)
                places.append(at)
            ends = pa.array(np.cumsum([0, *map(len, places)]), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(x) if x else [], t)) for x, t in ((hashes, pa.int64()), (places, pa.int32()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes, pa.binary()), *lists], ["id", "codes", "hashes", "places"])

    texts = work.store("texts", source.mapInArrow(reduce, f"id {kind}, codes binary, hashes array<long>, places array<int>"))
    seeded = texts.select("id", F.explode(F.arrays_zip("hashes", "places")).alias("seed")).select("id", F.col("seed.hashes").alias("hash"), F.col("seed.places").alias("at"))
    first = seeded.groupBy("hash").agg(F.min(F.struct("id", "at")).alias("first"), F.max("id").alias("last"), F.count("*").alias("holders"))
    shared = first.where("first.id < last").select("hash", F.col("first.id").alias("source_id"), F.col("first.at").alias("source_at"), "holders")
    # A list holds the shared seeds of one document; a first holder keeps its own for the seams.
    held = joined_with_first(seeded, shared, "hash", work, "shared").groupBy("id").agg(F.collect_list(F.struct("at", "hash", "source_id", "source_at")).alias("seeds"))
    columns = ["id", "source_id", *"abcdxyn", "keys"]
    schema = f"id {kind}, source_id {kind}, a int, b int, c int, d int, x array<int>, y array<int>, n array<int>, keys array<long>"
    kinds = [pa.int32()] * 4 + [pa.list_(pa.int32())] * 3 + [pa.list_(pa.int64())]

    def ends(matches: list[tuple[int, int]]) -> list[tuple]:
        return [(*found[0], *(x + SEED_WORDS for x in found[-1]), *zip(*straight(found)), None) for found in chains(matches)]

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, found in zip(batch.column(0), batch.column(1)):
                at, hashes, sources, source_at = (found.values.field(k) for k in range(4))
                order = np.argsort(at.to_numpy(), kind="stable")
                at, hashes, source_at = (v.to_numpy()[order] for v in (at, hashes, source_at))
                sources, key = sources.take(pa.array(order)).to_pylist(), key.as_py()
                matches: dict = {}
                for source, *match in zip(sources, at.tolist(), source_at.tolist()):
                    if source != key:
                        matches.setdefault(source, []).append(tuple(match))
                rows += [(key, source, *e) for source, pairs in matches.items() if len(pairs) > 1 for e in ends(pairs)]
                if across := seams(at, hashes, sources, source_at):
                    keys, x, y = zip(*across)
                    rows.append((key, None, *[None] * 4, x, y, None, keys))
            types = [batch.column(0).type] * 2 + kinds
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], columns)

    direct = work.store("direct", held.where(F.size("seeds") > 1).mapInArrow(chain, schema))
    across = direct.where("source_id is null").select("id", F.explode(F.arrays_zip("keys", "x", "y")).alias("seam"))
    across = across.select("id", F.col("seam.keys").alias("key"), F.col("seam.x").alias("at"), F.col("seam.y").alias("last_at"))
    first = across.groupBy("key").agg(F.min(F.struct("id", "at", "last_at")).alias("first"), F.max("id").alias("last"), F.count("*").alias("holders"))
    tied = joined_with_first(across, first.where("first.id < last").drop("last"), "key", work, "seams").where("id != first.id")
    both_ends = F.explode(F.array(F.struct("at", F.col("first.at").alias("source_at")), F.struct(F.col("last_at").alias("at"), F.col("first.last_at").alias("source_at"))))
    tied = tied.select("id", F.col("first.id").alias("source_id"), both_ends.alias("match")).groupBy("id", "source_id").agg(F.collect_set("match").alias("matches"))

    def chain_tied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, source, pairs in zip(*batch.columns):
                matches = list(zip(*(pairs.values.field(k).to_pylist() for k in (0, 1))))
                rows += [(key.as_py(), source.as_py(), *e) for e in ends(matches)]
            types = [batch.column(0).type] * 2 + kinds
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], columns)

    chained = direct.where("source_id is not null").unionByName(tied.mapInArrow(chain_tied, schema)).drop("keys")
    chained = work.store("chains", chained.withColumn("number", F.monotonically_increasing_id()))

    # Only the words around a chain go on; a word takes two bytes, and passages may reach beyond their seeds.
    # Where one goes on for longer, the seeds there lead to an earlier text that shares at least ``words`` of it.
    margin = words + 2 * (SEED_WORDS + WINDOW)

    def side(key: str, start: str, stop: str, own: bool) -> Column:
        begin = F.greatest(F.lit(0), F.col(start) - margin)
        return F.struct(F.col(key).alias("id"), begin.alias("begin"), (F.col(stop) + margin - begin).alias("length"), F.lit(own).alias("own"))

    # Both sides of all chains are looked up at once, so the texts' words move a single time.
    asked = chained.select("number", F.explode(F.array(side("id", "a", "c", True), side("source_id", "b", "d", False))).alias("side")).select("number", "side.*")
    # One row stands for rows that repeat an id.
    cut = asked.join(texts.select("id", "codes"), "id").select("number", "own", "begin", F.substring("codes", 2 * F.col("begin") + 1, 2 * F.col("length")).alias("piece"))
    of = lambda own: F.max(F.when(F.col("own") == own, F.struct("piece", "begin")))
    both = cut.groupBy("number").agg(of(True).alias("left"), of(False).alias("right"))
    pieces = chained.join(both, "number")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            columns = [batch.column(k).to_pylist() for k in range(4, 9)]
            for i, (own, other, p, q, *chain) in enumerate(zip(batch.column(2), batch.column(3), *columns)):
                left, right = (np.frombuffer(v.as_buffer(), "<u2") for v in (own, other))
                for a_from, a_to, b_from, b_to, alike in aligned(left, right, [(x - p, y - q, n) for x, y, n in zip(*chain)], words, similarity):
                    rows.append(i)
                    found.append((a_from + p, a_to + p, b_from + q, b_to + q, alike))
            ids = [batch.column(k).take(pa.array(rows, pa.int64())) for k in (0, 1)]
            ends = [pa.array([f[k] for f in found], pa.int64()) for k in range(4)]
            yield pa.RecordBatch.from_arrays([ids[0], *ends[:2], ids[1], *ends[2:], pa.array([f[4] for f in found], pa.float64())], names)

    names = ["id", "start_word", "end_word", "source_id", "source_start", "source_end", "similarity"]
    passages = pieces.select("id", "source_id", *(F.col(c).alias(c.replace(".", "_")) for c in ("left.piece", "right.piece", "left.begin", "right.begin")), "x", "y", "n").mapInArrow(
        align, f"id {kind}, start_word long, end_word long, source_id {kind}, source_start long, source_end long, similarity double"
    )
    # Two chains can lead to one passage, or to a part of it.
    wider = lambda p, q: (q["start_word"] <= p["start_word"]) & (q["end_word"] >= p["end_word"]) & (q["source_start"] <= p["source_start"]) & (q["source_end"] >= p["source_end"])
    passages = passages.groupBy("id", "source_id").agg(F.collect_set(F.struct(*names[1:3], *names[4:])).alias("all"))
    whole = F.filter("all", lambda p: ~F.exists("all", lambda q: (p != q) & wider(p, q)))
    passages = passages.select("id", "source_id", F.explode(whole).alias("one")).select("id", *(c if c == "source_id" else f"one.{c}" for c in names[1:]))
    return passages.withColumnRenamed("id", id_col)


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words and more that rows of ``documents`` share."""
    return shared_passages(load(spark, folder, "documents"))
