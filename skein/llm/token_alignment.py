"""Aligns the tokens of two tokenizers over the same texts and counts which tokens meet.

Both tokenizers cut a text's bytes, so their tokens are compared by the byte offsets
at which they end. Where a token of each ends, a group of tokens ends. Each tokenizer
marks its ends on a line as long as the text, and the other one's ends are looked up
there, all at once.

Two tokens are linked where they share a group. How many texts link them is counted
over the whole corpus. Texts are taken in blocks, so a pair that nearly every text
holds is counted, sent and looked up once a block.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from skein.config import load
from skein.llm.byte_bpe import tokenizer
from skein.llm.workspace import Workspace

# Pairs of linked tokens in the texts of one block, repeats between texts included.
BLOCK_PAIRS = 2_000_000
# Links of a group from which equal tokens are counted before they are paired.
LARGE_GROUP = 1024
STATISTICS = ("n_a", "n_b", "n_groups", "n_links")


def shared_ends(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the groups end: for each, the number of tokens of either list up to its end.

    ``first`` and ``second`` are rising byte offsets that end alike.
    """
    if not len(first):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)

    def met(ends: np.ndarray, others: np.ndarray) -> np.ndarray:
        line = np.zeros(ends[-1] + 1, bool)
        line[others] = True
        return np.flatnonzero(line[ends]) + 1

    return met(first, second), met(second, first)


def common_ends(first: list[int], second: list[int]) -> tuple[list[int], list[int]]:
    """As :func:`shared_ends`, from lists to lists."""
    ends_a, ends_b = shared_ends(np.array(first, np.int64), np.array(second, np.int64))
    return ends_a.tolist(), ends_b.tolist()


def linked_pairs(a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of linked ids, ``a`` in the upper and ``b`` in the lower 32 bits, and how often each is linked."""
    starts_a, starts_b = np.append(0, ends_a[:-1]), np.append(0, ends_b[:-1])
    width = ends_b - starts_b
    links = (ends_a - starts_a) * width
    large = links >= LARGE_GROUP
    keys, times = [], []
    for i in np.flatnonzero(large):
        left, n_left = np.unique(a[starts_a[i] : ends_a[i]], return_counts=True)
        right, n_right = np.unique(b[starts_b[i] : ends_b[i]], return_counts=True)
        keys.append((left[:, None] << 32 | right).ravel())
        times.append(np.outer(n_left, n_right).ravel())
    if large.any():
        starts_a, starts_b, width, links = (x[~large] for x in (starts_a, starts_b, width, links))
    group = np.repeat(np.arange(len(links)), links)
    place = np.arange(len(group)) - (np.cumsum(links) - links)[group]
    row, column = np.divmod(place, width[group])
    pairs = a[starts_a[group] + row] << 32 | b[starts_b[group] + column]
    if not keys:
        return np.unique(pairs, return_counts=True)
    keys, places = np.unique(np.concatenate([*keys, pairs]), return_inverse=True)
    return keys, np.bincount(places, np.concatenate([*times, np.ones(len(pairs))])).astype(np.int64)


class TokenizerPair:
    """A byte-level vocabulary (a file of the tokenizers library) and a sentencepiece model.

    The sentencepiece model puts a space before each text, so the other one gets the
    text with a space too. Strings of special tokens are ordinary text to both.
    """

    def __init__(self, byte_path: str, piece_path: str):
        from sentencepiece import SentencePieceProcessor

        self._bytes = tokenizer(byte_path, fast=True)
        self._pieces = SentencePieceProcessor(model_file=piece_path)
        spelled = lambda i: bytes([int(self._pieces.id_to_piece(i)[1:-1], 16)]) if self._pieces.is_byte(i) else self._pieces.id_to_piece(i).replace("▁", " ").encode()
        self._spelled = [spelled(i) for i in range(self._pieces.vocab_size())]
        table = self._bytes.table
        self._sizes_a = np.array([len(table.get(i, b"")) for i in range(max(table) + 1)])
        self._sizes_b = np.array(list(map(len, self._spelled)))
        # Ids as text: followed by a comma, or by the sign that ends their side of a group.
        names = [f"{i}{sign}" for count, signs in ((len(self._sizes_a), ",|"), (len(self._sizes_b), ",;")) for sign in signs for i in range(count)]
        self._names = np.array(names, "S").reshape(-1, 1).view(np.uint8)

    def cut(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of both tokenizers and the byte offsets at which the tokens of each end.

        All are empty for a null or empty text, and for one that either tokenizer
        changes, because its tokens then don't cut the same bytes.
        """
        nothing = (np.zeros(0, np.int64),) * 4
        if not text:
            return nothing
        pieces = self._pieces.encode(text)
        if b"".join(map(self._spelled.__getitem__, pieces)) != b" " + text.encode():
            return nothing
        a, b = self._bytes.encode(" " + text).astype(np.int64), np.array(pieces, np.int64)
        return a, b, np.cumsum(self._sizes_a[a]), np.cumsum(self._sizes_b[b])

    def align(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of both tokenizers and, for each group, the number of ids up to its end."""
        a, b, *ends = self.cut(text)
        return a, b, *shared_ends(*ends)

    def spell(self, a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray) -> str:
        """Groups as text: the ids of both sides in order, like ``12,7|30;5|8,9``."""
        names = np.empty(len(a) + len(b), np.int64)
        for ids, ends, others, base in ((a, ends_a, np.append(0, ends_b[:-1]), 0), (b, ends_b, ends_a, 2 * len(self._sizes_a))):
            last = np.zeros(len(ids), np.int64)
            last[ends - 1] = 1
            group = np.cumsum(last) - last
            names[np.arange(len(ids)) + others[group]] = ids + base + last * len(self._sizes_b if base else self._sizes_a)
        written = self._names[names]
        return written[written > 0].tobytes()[:-1].decode()


@cache
def tokenizer_pair(byte_path: str, piece_path: str) -> TokenizerPair:
    """The worker's pair of tokenizers, read on first use."""
    return TokenizerPair(byte_path, piece_path)


def align_texts(docs: DataFrame, byte_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, a_ids, b_ids, groups`` of every row.

    ``groups`` holds, for each group, how many ids of either list lie before its end.
    Null and empty texts, and those that a tokenizer changes, have empty lists. Repeated
    rows each get their row, an empty table gives an empty result, and other columns are
    ignored. Both files must be readable on every worker.
    """
    group = pa.list_(pa.struct([("a_end", pa.int32()), ("b_end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(byte_path, piece_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                found = [pair.cut(text.as_py()) for text in part.column(1)]
                groups = [[{"a_end": x, "b_end": y} for x, y in zip(*common_ends(*ends))] for _, _, *ends in found]
                ids = (pa.array([f[i].astype(np.int32) for f in found], pa.list_(pa.int32())) for i in (0, 1))
                yield pa.RecordBatch.from_arrays([part.column(0), *ids, pa.array(groups, group)], [id_col, "a_ids", "b_ids", "groups"])

    source = docs.select(id_col, F.col(text_col).cast("string").alias("_text"))
    return source.mapInArrow(run, f"`{id_col}` {source.schema[id_col].dataType.simpleString()}, a_ids array<int>, b_ids array<int>, groups array<struct<a_end:int,b_end:int>>")


def _blocks(docs: DataFrame, byte_path: str, piece_path: str, id_col: str, text_col: str) -> DataFrame:
    """Aligned texts in blocks.

    A block lists its distinct ``pairs`` and in how many of its texts each is linked.
    ``places`` and ``times`` hold, text after text, which of them a text links and how
    often; ``lengths`` tells how many belong to each text.
    """

    def finished(rows: list[tuple], keys: list[np.ndarray], times: list[np.ndarray]) -> pa.RecordBatch:
        pairs, places, texts = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
        ids, *counts, digests = zip(*rows)
        one = lambda values, kind: pa.array([values], pa.list_(kind))
        flat = [places.astype("<u4").tobytes(), np.concatenate(times).astype("<u4").tobytes()]
        block = uuid.uuid4().int >> 65
        columns = [pa.array([block]), one(ids, kind_of_id), *(one(c, pa.int64()) for c in counts), one(digests, pa.string()), one(list(map(len, keys)), pa.int32()), one(pairs, pa.int64()), one(texts, pa.int64()), *(pa.array([x], pa.binary()) for x in flat)]
        return pa.RecordBatch.from_arrays(columns, [f.name for f in schema])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(byte_path, piece_path)
        rows, keys, times, size = [], [], [], 0
        for batch in batches:
            for at in range(batch.num_rows):
                a, b, *ends = pair.align(batch.column(1)[at].as_py())
                found, often = linked_pairs(a, b, *ends) if len(a) else (a, b)
                digest = hashlib.sha256(pair.spell(a, b, *ends).encode()).hexdigest() if len(a) else ""
                rows.append((batch.column(0)[at].as_py(), len(a), len(b), len(ends[0]), int(often.sum()), digest))
                keys.append(found)
                times.append(often)
                size += len(found)
                if size >= BLOCK_PAIRS:
                    yield finished(rows, keys, times)
                    rows, keys, times, size = [], [], [], 0
        if rows:
            yield finished(rows, keys, times)

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    kind_of_id = to_arrow_type(source.schema["id"].dataType)
    counts = ", ".join(f"{name} array<long>" for name in STATISTICS)
    schema = StructType.fromDDL(f"block long, ids array<{kind}>, {counts}, digests array<string>, lengths array<int>, pairs array<long>, texts array<long>, places binary, times binary")
    return source.mapInArrow(run, schema)


def link_statistics(docs: DataFrame, byte_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How each text's tokens align, and how usual its links are in the corpus.

    Returns ``id_col``, the numbers of tokens (``n_a``, ``n_b``), groups and links,
    ``n_best`` (links that no other partner of their first token exceeds in the number
    of texts that hold them), ``count_sum`` (those numbers summed over the links) and
    ``groups_sha256``, a digest of the groups as ``TokenizerPair.spell`` writes them. Texts without
    tokens, as in ``align_texts``, have zeros and an empty digest. Repeated rows count
    as texts of their own.
    """
    work = Workspace(docs.sparkSession, "token-alignment")
    blocks = work.store("blocks", _blocks(docs, byte_path, piece_path, id_col, text_col))
    held = blocks.select(F.explode(F.arrays_zip("pairs", "texts")).alias("p"))
    counted = held.groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.texts").alias("texts"))
    # A token has no more partners than the other vocabulary has tokens.
    partners = Window.partitionBy(F.shiftright("pair", 32))
    counted = work.store("pairs", counted.withColumn("best", F.col("texts") == F.max("texts").over(partners)))
    asked = blocks.select("block", F.posexplode("pairs").alias("at", "pair"))
    answers = asked.join(counted, "pair").select(F.col("block").alias("of"), "at", "texts", "best")

    def add_up(left: pa.Table, right: pa.Table) -> pa.Table:
        usual, best = np.zeros(right.num_rows, np.int64), np.zeros(right.num_rows, np.int64)
        at = right["at"].to_numpy()
        usual[at], best[at] = right["texts"].to_numpy(), right["best"].to_numpy()
        row = {name: left[name].combine_chunks()[0] for name in left.column_names}
        places, times = (np.frombuffer(row[name].as_buffer(), "<u4").astype(np.int64) for name in ("places", "times"))
        stops = np.cumsum(row["lengths"].values.to_numpy())
        total = lambda values: pa.array(np.diff(np.append(0, np.cumsum(values * times))[np.append(0, stops)]))
        return pa.table([row["ids"].values, *(row[name].values for name in STATISTICS), total(best[places]), total(usual[places]), row["digests"].values], names)

    names = [id_col, *STATISTICS, "n_best", "count_sum", "groups_sha256"]
    schema = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, " + ", ".join(f"{n} long" for n in names[1:-1]) + ", groups_sha256 string"
    texts = blocks.drop("pairs", "texts")
    return texts.groupBy("block").cogroup(answers.groupBy("of")).applyInArrow(add_up, schema)


def document_alignment(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment of the ``documents`` table between the 50k byte-level and the 32k piece vocabulary.

    Their files are read from ``tokenizer_dir``, by default the folder that the
    environment variable TOKENIZER_DIR names.
    """
    root = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return link_statistics(load(spark, folder, "documents"), os.path.join(root, "byte_bpe_50k.json"), os.path.join(root, "piece_bpe_32k.model"))
