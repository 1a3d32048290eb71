"""BPE encoding and decoding by an automaton over tokens, compiled from the list of merges.

The automaton accepts exactly the token sequences that merging would produce. Its
state is the last token, and an arc for token ``b`` leaves token ``a`` if merging
leaves the two side by side. The merges are added one after another. The gadget for
a merge ``(u, v)`` removes the arc for ``v`` after ``u`` and adds the new token ``uv``,
which may follow whatever ``u`` may follow and precede whatever ``v`` may precede.

New tokens so inherit the arcs of older ones. Numbered along that inheritance, with
the newest heirs first, all pairs that one gadget parts form a rectangle. The finished
table is the union of these rectangles, with equal rows (states) and equal columns
(arc labels) stored once.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from skein.config import load
from skein.llm.byte_bpe import SPLIT_PATTERN, byte_characters

# No match of the split pattern crosses the edge of one of these, which are found sooner.
# Python's white space includes four separators (1C to 1F) that the pattern counts as signs.
CHUNK_PATTERN = r" ?[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+(?![\S\x1c-\x1f])|[^\S\x1c-\x1f]+"
# Chunks, and parts of chunks, a worker remembers before it starts afresh; about 100 MB each.
REMEMBERED = 500_000
# Rows of the table that are filled at once while it is compiled.
STRIPE = 1024


def _inheritance(parents: list[int], newest: int) -> tuple[np.ndarray, np.ndarray]:
    """Number the tokens so that each stands before its heirs, the newest heirs first.

    ``parents`` holds the parent of each token, -1 for symbols. Returns the numbers,
    and the size of each token's group: itself and all that descend from it.
    """
    sizes, used = [1] * newest, [1] * newest
    places = [0] * newest
    for token in range(newest - 1, -1, -1):
        parent = parents[token]
        if parent >= 0:
            places[token] = used[parent]
            used[parent] += sizes[token]
            sizes[parent] += sizes[token]
    roots = 0
    for token, parent in enumerate(parents):
        if parent >= 0:
            places[token] += places[parent]
        else:
            places[token] = roots
            roots += sizes[token]
    return np.array(places, np.int64), np.array(sizes, np.int64)


class MergeAutomaton:
    """Deterministic automaton for the merges ``(left, right)``, most urgent first.

    ``symbols`` are the byte strings that texts are made of before any merge. Tokens
    are numbered: the symbols in order, then one per merge. ``ids`` gives each token's
    id; by default its number.
    """

    def __init__(self, symbols: list[bytes], merges: list[tuple[bytes, bytes]], ids: dict[bytes, int] | None = None):
        self.labels = [*symbols, *(a + b for a, b in merges)]
        numbers = {label: i for i, label in enumerate(self.labels)}
        if len(numbers) < len(self.labels):
            raise ValueError("two merges make the same token, or one makes a symbol")
        first = len(symbols)
        pairs = [(numbers[a], numbers[b]) for a, b in merges]
        self._merged = {pair: i for i, pair in enumerate(pairs, first)}
        self._parts = [(-1, -1)] * first + pairs
        live = set(range(first))
        for token, (left, right) in enumerate(pairs, first):
            if left in live and right in live and not self._parted(left, right, token):
                live.add(token)
        self.ids = [ids[label] for label in self.labels] if ids else list(range(len(self.labels)))
        self._lengths = list(map(len, self.labels))
        self._longest = max(self._lengths, default=0)
        # The arcs' labels as a tree: the next node for a node and a byte, and the token that ends at a node.
        # A token whose parts never stand side by side has no arcs.
        self._next: dict[int, int] = {}
        self._ending: list[int | None] = [None]
        for token in live:
            node = 0
            for byte in self.labels[token]:
                node = self._next.setdefault(node << 8 | byte, len(self._ending))
                if node == len(self._ending):
                    self._ending.append(None)
            self._ending[node] = token
        self._compile()

    def _parted(self, left: int, right: int, before: int) -> bool:
        """Whether one of the merges made ``before`` a token keeps ``right`` from following ``left``."""
        while self._merged.get((left, right), before) >= before:
            if left > right:
                before, left = left, self._parts[left][1]
            else:
                before, right = right + 1, self._parts[right][0]
            if left < 0 or right < 0:
                return False
        return True

    def _compile(self) -> None:
        count = len(self.labels)
        rows, row_sizes = _inheritance([right for _, right in self._parts], count)
        columns, column_sizes = _inheritance([left for left, _ in self._parts], count)
        # Sizes of the groups as far as heirs newer than the merge at hand go.
        newer_rows, newer_columns = [1] * count, [1] * count
        gadgets = []
        for token in range(count - 1, -1, -1):
            left, right = self._parts[token]
            if left < 0:
                break
            # In a run of one token, pairs merge from the left, so the new token doesn't follow the old one.
            width = newer_columns[right] + (int(column_sizes[token]) if left == right else 0)
            gadgets.append((rows[left], rows[left] + newer_rows[left], columns[right], columns[right] + width))
            newer_rows[right] += int(row_sizes[token])
            newer_columns[left] += int(column_sizes[token])
        top, bottom, start, stop = np.array(gadgets, np.int64).reshape(-1, 4).T

        # Rows and columns between two edges of rectangles are equal.
        row_edges, column_edges = np.unique([0, *top, *bottom]), np.unique([0, *start, *stop])
        row_of, column_of = np.searchsorted(row_edges, rows, "right") - 1, np.searchsorted(column_edges, columns, "right") - 1
        top, bottom = np.searchsorted(row_edges, top), np.searchsorted(row_edges, bottom)
        start, stop = np.searchsorted(column_edges, start), np.searchsorted(column_edges, stop)
        states: dict[bytes, int] = {}
        state_of = np.zeros(len(row_edges), np.int64)
        for at in range(0, len(row_edges), STRIPE):
            stripe = np.zeros((min(STRIPE, len(row_edges) - at), len(column_edges)), bool)
            for i in np.flatnonzero((top < at + len(stripe)) & (bottom > at)):
                stripe[max(0, top[i] - at) : bottom[i] - at, start[i] : stop[i]] = True
            for i, row in enumerate(np.packbits(stripe, axis=1, bitorder="little"), at):
                state_of[i] = states.setdefault(row.tobytes(), len(states))
        width = -(-len(column_edges) // 8)
        self.n_states = len(states)
        self._table = b"".join(states)
        self._row, self._column = (state_of[row_of] * width).tolist(), column_of.tolist()

    def follows(self, left: int, right: int) -> bool:
        """Whether an arc for token ``right`` leaves the state of token ``left``."""
        column = self._column[right]
        return not self._table[self._row[left] + (column >> 3)] >> (column & 7) & 1

    def _arcs(self, word: bytes, at: int) -> list[int]:
        """Tokens that ``word`` continues with at ``at``, shortest first."""
        node, found = 0, []
        for byte in word[at : at + self._longest]:
            node = self._next.get(node << 8 | byte)
            if node is None:
                break
            if self._ending[node] is not None:
                found.append(self._ending[node])
        return found

    def walk(self, word: bytes) -> list[int]:
        """Tokens on the one path whose labels spell ``word``.

        The longest arc is tried first. The tokens up to any place are the same on all
        ways there, so a place from which no arc leads on is never entered again.
        """
        path, arcs = [], [self._arcs(word, 0)]
        at, closed = 0, set()
        while at < len(word):
            while arcs[-1]:
                token = arcs[-1].pop()
                end = at + self._lengths[token]
                if end not in closed and (not path or self.follows(path[-1], token)):
                    path.append(token)
                    arcs.append(self._arcs(word, end))
                    at = end
                    break
            else:
                if not path:
                    raise ValueError(f"no tokens spell {word!r}")
                closed.add(at)
                at -= self._lengths[path.pop()]
                arcs.pop()
        return path


class AutomatonTokenizer:
    """Encodes and decodes texts like the tokenizers library with the byte-level file at ``path``.

    Strings of the file's added tokens become those tokens, as in the library, unless
    ``added`` is false. The object can be sent to workers, which don't need the file.
    """

    def __init__(self, path: str, added: bool = True):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        to_byte = {c: bytes([b]) for b, c in enumerate(byte_characters())}
        spelled = lambda token: b"".join(to_byte[c] for c in token)
        merges = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        ids = {spelled(t): i for t, i in content["model"]["vocab"].items() if t not in special}
        symbols = [bytes([b]) for b in range(256)]
        self.automaton = MergeAutomaton(symbols, [(spelled(a), spelled(b)) for a, b in merges], ids)
        self.labels = dict(zip(self.automaton.ids, self.automaton.labels)) | {i: t.encode() for t, i in special.items()}
        self._special = {t: np.array([i], "<u4").tobytes() for t, i in special.items()} if added else {}
        self._begin()

    def _begin(self) -> None:
        self._chunks: dict[str, bytes] = {}
        self._words: dict[str, bytes] = {}
        self._ids = [i.to_bytes(4, "little") for i in self.automaton.ids]
        self._coarse, self._fine = re.compile(CHUNK_PATTERN).findall, regex.compile(SPLIT_PATTERN).findall
        self._cut = re.compile("(" + "|".join(map(re.escape, self._special)) + ")").split

    def __getstate__(self) -> dict:
        return {k: self.__dict__[k] for k in ("automaton", "labels", "_special")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._begin()

    def _remembered(self, parts: list[str], memory: dict[str, bytes], encode: Callable[[str], bytes]) -> bytes:
        """The joined ids of ``parts``; those not in ``memory`` are encoded and kept there."""
        found = list(map(memory.get, parts))
        if None in found:
            if len(memory) >= REMEMBERED:
                memory.clear()
            for i, part in enumerate(parts):
                if found[i] is None:
                    found[i] = encode(part)
                    if len(part) < 64:
                        memory[part] = found[i]
        return b"".join(found)

    def _encode_word(self, word: str) -> bytes:
        return b"".join(map(self._ids.__getitem__, self.automaton.walk(word.encode())))

    def _encode_chunk(self, chunk: str) -> bytes:
        return self._remembered(self._fine(chunk), self._words, self._encode_word)

    def _encode_plain(self, text: str) -> bytes:
        return self._remembered(self._coarse(text), self._chunks, self._encode_chunk)

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers."""
        if any(t in text for t in self._special):
            return b"".join(self._special.get(part) or self._encode_plain(part) for part in self._cut(text))
        return self._encode_plain(text)

    def decode(self, ids: bytes) -> str:
        """The text that ``ids`` spell; bytes that are no character become U+FFFD."""
        return b"".join(map(self.labels.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def _mapped(rows: DataFrame, column: str, new: list[StructField], broadcast, work) -> DataFrame:
    """``rows`` with columns ``new`` in place of ``column`` and their namesakes, computed by ``work(tokenizer, value)``."""
    kept = [f for f in rows.schema if f.name not in (column, *(n.name for n in new))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                values = zip(*(work(broadcast.value, v.as_py()) for v in part.column(len(kept))))
                yield pa.RecordBatch.from_arrays([*part.columns[: len(kept)], *map(pa.array, values, kinds)], [f.name for f in schema])

    schema, kinds = StructType([*kept, *new]), [to_arrow_type(n.dataType) for n in new]
    return rows.select(*(F.col(f"`{f.name}`") for f in kept), column).mapInArrow(run, schema)


def encode_texts(docs: DataFrame, tokenizer: AutomatonTokenizer, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_tokens, ids`` of every row.

    ``ids`` is binary: little-endian unsigned 32-bit integers, as token files hold them.
    A null text counts as empty and has no tokens. Repeated rows each get their row,
    an empty table gives an empty result, and other columns are ignored.
    """

    def encode(codec: AutomatonTokenizer, text: str) -> tuple[int, bytes]:
        ids = codec.encode(text)
        return len(ids) // 4, ids

    source = docs.select(F.col(id_col), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("_text"))
    new = [StructField("n_tokens", LongType()), StructField("ids", BinaryType())]
    return _mapped(source, "_text", new, docs.sparkSession.sparkContext.broadcast(tokenizer), encode)


def decode_ids(rows: DataFrame, tokenizer: AutomatonTokenizer, ids_col: str = "ids") -> DataFrame:
    """``rows`` with the column ``text`` in place of ``ids_col``: the text its ids spell, null for null ids."""
    decode = lambda codec, ids: (None if ids is None else codec.decode(ids),)
    return _mapped(rows, ids_col, [StructField("text", StringType())], rows.sparkSession.sparkContext.broadcast(tokenizer), decode)


def document_round_trip(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of the ids of every text in ``documents``, and of the text decoded from them.

    The 50k byte-level vocabulary is read from ``tokenizer_dir``, by default the folder
    that the environment variable TOKENIZER_DIR names.
    """
    codec = AutomatonTokenizer(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = encode_texts(load(spark, folder, "documents"), codec).withColumn("ids_sha256", F.sha2("ids", 256))
    return decode_ids(encoded, codec).select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))
