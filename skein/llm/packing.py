"""Packing documents into training sequences along a space-filling curve.

Documents close on a Hilbert curve through a few projected dimensions use similar
tokens, so neighbours in a sequence are related. One range shuffle puts the
documents in curve order; each partition then fills its sequences one after the
other. What is left at its end goes into sequences whose lengths are powers of two,
which need no padding.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.config import load
from skein.llm.byte_bpe import tokenizer
from skein.llm.workspace import Workspace

SEQUENCE_TOKENS = 1024
END_ID = 0
# Documents are hashed to vectors of BUCKETS dimensions and projected to DIMENSIONS.
BUCKETS, DIMENSIONS, BITS = 256, 4, 15


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Position of each row of ``points`` on the Hilbert curve through a grid of ``2**bits`` cells a side.

    Works on all points at once, after Skilling's transposed form: from the highest bit
    down, each coordinate flips or swaps the lower bits of the first, then a Gray code is undone.
    """
    axes = points.T.astype(np.uint64).copy()
    one = np.uint64(1)
    for bit in range(bits - 1, 0, -1):
        low = (one << np.uint64(bit)) - one
        for axis in axes:
            high = axis >> np.uint64(bit) & one == 1
            swap = np.where(high, np.uint64(0), (axes[0] ^ axis) & low)
            axis ^= swap
            axes[0] ^= np.where(high, low, swap)
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    flip = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(axes[-1] >> np.uint64(bit) & one == 1, (one << np.uint64(bit)) - one, np.uint64(0))
    axes ^= flip
    keys = np.zeros_like(axes[0])
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << one | axis >> np.uint64(bit) & one
    return keys


def curve_keys(documents: list[np.ndarray]) -> np.ndarray:
    """Hilbert keys of documents given as token ids."""
    counts = np.zeros((len(documents), BUCKETS))
    for row, ids in zip(counts, documents):
        row += np.bincount(ids.astype(np.uint32) * np.uint32(2654435761) >> np.uint32(24), minlength=BUCKETS)
    vectors = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
    projection = np.random.default_rng(7).standard_normal((BUCKETS, DIMENSIONS)) / 4
    cells = np.clip((vectors @ projection + 0.5) * 2**BITS, 0, 2**BITS - 1)
    return hilbert_keys(cells.astype(np.uint64), BITS).astype(np.int64)


def fill_sequences(documents: Iterator[tuple[object, np.ndarray]], size: int) -> Iterator[tuple]:
    """Cut documents, in order, into pieces ``id, start, length, crc32, tokens, sequence, offset``.

    Sequences hold ``size`` ids; the rest at the end is cut into powers of two.
    """
    sequence, offset, waiting = 0, 0, []

    def piece(key, ids, start, length, sequence, offset):
        return key, start, length, zlib.crc32(ids[start : start + length].astype("<u4").tobytes()), len(ids), sequence, offset

    for key, ids in documents:
        start = 0
        while start < len(ids):
            length = min(size - offset, len(ids) - start)
            waiting.append((key, ids, start, length))
            start, offset = start + length, offset + length
            if offset == size:
                at = 0
                for part in waiting:
                    yield piece(*part, sequence, at)
                    at += part[3]
                sequence, offset, waiting = sequence + 1, 0, []
    left, room, at = offset, 0, 0
    for key, ids, start, length in waiting:
        while length:
            if not room:
                room, at = 1 << left.bit_length() - 1, 0
                left -= room
            taken = min(room, length)
            yield piece(key, ids, start, taken, sequence, at)
            start, length, room, at = start + taken, length - taken, room - taken, at + taken
            sequence += not room


def pack_documents(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text", sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of all documents, packed into sequences of at most ``sequence_tokens`` ids.

    A document is the ids of its text under the tokenizer file ``path``, then id 0; a
    null or empty text is that end only. One row per piece: ``id_col, start, length,
    ids_crc32, doc_tokens, sequence_id, offset``. Each id lies in exactly one piece,
    and a sequence's pieces leave no gap. Repeated rows and null ids are packed like any
    other row. An empty table gives an empty result. Other columns are ignored.
    """
    if sequence_tokens & (sequence_tokens - 1):
        raise ValueError("sequence_tokens must be a power of two")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = tokenizer(path, fast=True)
        width = np.uint16 if max(codec.table) < 2**16 else np.uint32
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                ids = [np.append(codec.encode(t.as_py() or ""), np.uint32(END_ID)) for t in part.column(1)]
                wide = pa.array(np.full(len(ids), np.dtype(width).itemsize, np.int32))
                data = pa.array([x.astype(width).tobytes() for x in ids], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(curve_keys(ids)), wide, data], ["id", "key", "width", "ids"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        names = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

        def documents():
            for batch in batches:
                for key, width, data in zip(*(batch.column(i) for i in range(3))):
                    yield key.as_py(), np.frombuffer(data.as_buffer(), f"<u{width.as_py()}")

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * 7
            kinds = [kind, *[pa.int64()] * 6]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        rows = []
        for row in fill_sequences(documents(), sequence_tokens):
            rows.append((*row[:5], row[5] + first, row[6]))
            if len(rows) == 20_000:
                yield batch_of(rows)
                rows = []
        yield batch_of(rows)

    from pyspark.sql.pandas.types import to_arrow_type

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = to_arrow_type(source.schema["id"].dataType)
    type_name = source.schema["id"].dataType.simpleString()
    encoded = source.mapInArrow(encode, f"id {type_name}, key long, width int, ids binary")
    # Stored, so that sampling the ranges doesn't encode everything twice.
    stored = Workspace(docs.sparkSession, "packing").store("encoded", encoded)
    # The hash spreads documents with equal keys, such as copies, over several ranges.
    order = [F.col("key"), F.xxhash64("id")]
    ranged = stored.repartitionByRange(*order).sortWithinPartitions(*order)
    schema = f"id {type_name}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return ranged.select("id", "width", "ids").mapInArrow(pack, schema).withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The ``documents`` table packed into sequences of 1024 tokens of the 50k byte-level vocabulary.

    The tokenizer's folder defaults to the environment variable TOKENIZER_DIR.
    """
    return pack_corpus(load(spark, folder, "documents"), tokenizer_dir)


def pack_corpus(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """As ``packed_documents``, for any table with the columns of ``documents``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(docs, path)
