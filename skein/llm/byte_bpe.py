"""Byte-level BPE over Arrow batches with the tokenizers library, and its inverse.

A byte-level vocabulary spells every byte as one printable character. Texts are
cut into words at single spaces between visible characters, where no match of the
split pattern can cross; words repeat a lot, so each worker remembers their ids and
only new ones are split by the pattern and merged by the tokenizer's model.
"""

from __future__ import annotations

import base64
import hashlib
import json
import os
from collections.abc import Callable, Iterator
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from skein.config import load

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The tiktoken library gives up on white space of about a million characters.
LONG_TEXT, LONG_SPACE = 100_000, regex.compile(r"\s{50000}")
# Words a worker remembers before it starts afresh; about 150 MB.
REMEMBERED = 600_000


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable, else the next free one from U+0100."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in printable]
    return [chr(b) if b in printable else chr(256 + hidden.index(b)) for b in range(256)]


class ByteTokenizer:
    """Encodes and decodes texts by one byte-level vocabulary.

    ``path`` is a rank file (``.tiktoken``: a base64 token and its rank per line) or a
    tokenizer file of the tokenizers library (``.json``). Strings that look like
    special tokens are ordinary text. With ``fast`` the tiktoken library encodes whole
    texts and no words are remembered: the same ids, several times sooner.
    """

    def __init__(self, path: str, fast: bool = False):
        from tokenizers import Tokenizer
        from tokenizers.models import BPE

        self._spelled = dict(enumerate(byte_characters()))
        to_byte = {c: b for b, c in self._spelled.items()}
        if path.endswith(".json"):
            with open(path, encoding="utf-8") as file:
                special = {t["content"]: t["id"] for t in json.load(file)["added_tokens"]}
            self._special = set(special.values())
            tokenizer = Tokenizer.from_file(path)
            self._model = tokenizer.model
            vocabulary = tokenizer.get_vocab()
            self.table = {i: t.encode() if t in special else bytes(map(to_byte.get, t)) for t, i in vocabulary.items()}
        else:
            self._special = set()
            with open(path, "rb") as file:
                ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
            self.table = {rank: token for token, rank in ranks.items()}
            # Any two tokens may merge if their join is a token, and the lowest rank merges first.
            merges = [(t[:i], t[i:]) for t in sorted(ranks, key=ranks.get) for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
            self._model = BPE({self._spell(t): r for t, r in ranks.items()}, [(self._spell(a), self._spell(b)) for a, b in merges], ignore_merges=True)
        self._whole = self._tiktoken_encode() if fast else None
        self._pattern = regex.compile(SPLIT_PATTERN)
        self._words: dict[str, bytes] = {}
        self._pieces: dict[str, bytes] = {}

    def _spell(self, data: bytes) -> str:
        return data.decode("latin-1").translate(self._spelled)

    def _merge(self, piece: str) -> list[int]:
        return [t.id for t in self._model.tokenize(self._spell(piece.encode()))]

    def _tiktoken_encode(self) -> Callable[[str], list[int]]:
        import tiktoken

        # Token ids rise in the order of the merges, so they serve as ranks.
        ranks = {token: i for i, token in self.table.items() if i not in self._special}
        return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def _merged(self, piece: str) -> bytes:
        ids = self._pieces.get(piece)
        if ids is None:
            ids = np.array(self._merge(piece), np.uint32).tobytes()
            if len(self._pieces) >= REMEMBERED:
                self._pieces.clear()
            if len(piece) < 64:
                self._pieces[piece] = ids
        return ids

    def _split(self, chunk: str) -> bytes:
        return b"".join(map(self._merged, self._pattern.findall(chunk)))

    def encode(self, text: str) -> np.ndarray:
        """Ids of ``text`` as unsigned 32-bit integers."""
        if self._whole and (len(text) < LONG_TEXT or not LONG_SPACE.search(text)):
            return np.array(self._whole(text), np.uint32)
        first, *words = text.split(" ")
        if not first or first[-1].isspace():
            return self._encode_spaced([first, *words])
        found = list(map(self._words.get, words))
        if None in found:
            for i in [i for i, ids in enumerate(found) if ids is None]:
                found[i] = self._word(words[i])
                if found[i] is None:
                    return self._encode_spaced([first, *words])
        return np.frombuffer(b"".join([self._split(first), *found]), np.uint32)

    def _word(self, word: str) -> bytes | None:
        """Ids of ``word`` after a space, or None if it is empty or has white space at an end."""
        body, end = (word[:-1], word[-1]) if word[-1:] in (",", ".") else (word, "")
        if body.isalpha():
            ids = self._merged(" " + body) + (self._merged(end) if end else b"")
        elif not word or word[0].isspace() or word[-1].isspace():
            return None
        else:
            ids = self._split(" " + word)
        if len(self._words) >= REMEMBERED:
            self._words.clear()
        if len(word) < 64:
            self._words[word] = ids
        return ids

    def _encode_spaced(self, words: list[str]) -> np.ndarray:
        """As ``encode``, for texts in which other white space touches a single space."""
        out, held = [], words[0]
        for word in words[1:]:
            if word and not word[0].isspace() and held and not held[-1].isspace():
                out.append(held)
                held = " " + word
            else:
                held = f"{held} {word}"
        return np.frombuffer(b"".join(map(self._split, [*out, held])), np.uint32)

    def decode_bytes(self, ids: np.ndarray) -> bytes:
        """The bytes that ``ids`` stand for."""
        return b"".join(map(self.table.__getitem__, ids.tolist()))

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` stand for; characters cut at either end become U+FFFD."""
        return self.decode_bytes(ids).decode("utf-8", "replace")

    def offsets(self, ids: np.ndarray) -> list[tuple[int, int]]:
        """Start and end of each id in code points of the decoded text.

        Ids that share one character, because its bytes were split between them, all
        cover the whole character.
        """
        data = [self.table[i] for i in ids.tolist()]
        ends = [0, *accumulate(map(len, data))]
        lead = np.frombuffer(b"".join(data), np.uint8) & 0xC0 != 0x80
        before = [0, *np.cumsum(lead).tolist()]
        return [(before[a + 1] - 1, before[b]) for a, b in zip(ends, ends[1:])]


@cache
def tokenizer(path: str, fast: bool = False) -> ByteTokenizer:
    """The worker's tokenizer for ``path``, read on first use and kept with what it remembers."""
    return ByteTokenizer(path, fast)


def encode_texts(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``ids`` and ``offsets`` (start and end of each id in code points) of every row.

    A null text counts as empty and has empty lists. ``path`` must be readable on every
    worker. Other columns are ignored; an empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = tokenizer(path)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = [codec.encode(t.as_py() or "") for t in part.column(1)]
                spans = [[{"start": a, "stop": b} for a, b in codec.offsets(x)] for x in ids]
                kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([x.astype(np.int32) for x in ids], pa.list_(pa.int32())), pa.array(spans, kind)], [id_col, "ids", "offsets"])

    source = docs.select(id_col, F.col(text_col).cast("string").alias("_text"))
    kind = source.schema[id_col].dataType.simpleString()
    return source.mapInArrow(run, f"`{id_col}` {kind}, ids array<int>, offsets array<struct<start:int,stop:int>>")


def token_digests(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every row: ``id_col, n_tokens, ids_sha256, decoded_sha256``.

    The digests are of the decimal ids joined by spaces, and of the bytes decoded from
    the ids. Nulls, extra columns and empty tables behave as in ``encode_texts``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = tokenizer(path)
        names = [str(i) for i in range(max(codec.table) + 1)]
        for batch in batches:
            rows = []
            for text in batch.column(1):
                ids = codec.encode(text.as_py() or "")
                spelled = " ".join(map(names.__getitem__, ids.tolist()))
                rows.append((len(ids), hashlib.sha256(spelled.encode()).hexdigest(), hashlib.sha256(codec.decode_bytes(ids)).hexdigest()))
            count, encoded, decoded = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(count, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())], [id_col, "n_tokens", "ids_sha256", "decoded_sha256"])

    source = docs.select(id_col, F.col(text_col).cast("string").alias("_text"))
    schema = StructType([source.schema[id_col], StructField("n_tokens", LongType()), StructField("ids_sha256", StringType()), StructField("decoded_sha256", StringType())])
    return source.mapInArrow(run, schema)


def document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of the ``documents`` table by the 50k rank file in ``tokenizer_dir``.

    The folder defaults to the environment variable TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return token_digests(load(spark, folder, "documents"), path)
