"""The merge automaton, token alignment and hard negatives against plain libraries and brute force.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from skein.llm.byte_bpe import ByteTokenizer
from skein.llm.hard_negatives import hard_negatives
from skein.llm.merge_automaton import AutomatonTokenizer, MergeAutomaton, decode_ids, encode_texts
from skein.llm.token_alignment import align_texts, common_ends, link_statistics

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_PATH, PIECE_PATH = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"
CHARACTERS = "ab AB  \n\t\x1c'sdtlhetion19.,!-=…éß\u0085 日本🙂"
# Columns that a table may have besides, named like those the operators make.
CLASHING = ("ids", "n_tokens", "_text", "block", "pairs", "id", "at")


def odd_texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(1)
    texts = ["".join(rng.choices(CHARACTERS, k=rng.randint(0, 60))) for _ in range(150)]
    texts += [None, "", "same words", "same words", "x<|endoftext|> y", "▁ changed", "ab" * 40_000, "日" * 3000, "word " * 20_000]
    return [*enumerate(texts), (3, texts[3]), (None, "no id")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_texts(), "doc_id long, text string").select("*", *(F.lit(7).alias(c) for c in CLASHING))


@pytest.fixture(scope="module")
def codec():
    return AutomatonTokenizer(BYTE_PATH)


def test_automata_of_random_merges_tokenize_like_merging():
    """Among them are merges that never apply and merges of a token with itself."""
    rng = random.Random(2)
    for _ in range(400):
        tokens, merges = ["a", "b", "c"], []
        for _ in range(rng.randint(0, 12)):
            left, right = rng.choice(tokens), rng.choice(tokens)
            if left + right not in tokens:
                tokens.append(left + right)
                merges.append((left, right))
        automaton = MergeAutomaton([b"a", b"b", b"c"], [(a.encode(), b.encode()) for a, b in merges])
        model = BPE({t: i for i, t in enumerate(tokens)}, merges)
        for _ in range(10):
            text = "".join(rng.choices("abc", k=rng.randint(1, 14)))
            assert automaton.walk(text.encode()) == [t.id for t in model.tokenize(text)], (merges, text)


def test_a_token_made_twice_is_an_error():
    with pytest.raises(ValueError, match="two merges make the same token"):
        MergeAutomaton([b"a"], [(b"a", b"a"), (b"aa", b"a"), (b"a", b"aa")])
    with pytest.raises(ValueError, match="no tokens spell"):
        MergeAutomaton([b"a"], []).walk(b"ab")


def test_ids_and_texts_equal_the_library(docs, codec):
    plain = Tokenizer.from_file(BYTE_PATH)
    encoded = encode_texts(docs, codec)
    assert encoded.columns == ["doc_id", "n_tokens", "ids"]
    want = Counter()
    for i, text in odd_texts():
        ids = plain.encode(text or "", add_special_tokens=False).ids
        want[i, len(ids), np.array(ids, "<u4").tobytes(), plain.decode(ids, skip_special_tokens=False)] += 1
    both = decode_ids(encoded.withColumn("copy", F.col("ids")), codec)
    assert Counter((r.doc_id, r.n_tokens, bytes(r.copy), r.text) for r in both.collect()) == want
    assert codec.decode(np.array([8582], "<u4").tobytes()) == "�"
    assert AutomatonTokenizer(BYTE_PATH, added=False).encode("<|endoftext|>") != codec.encode("<|endoftext|>")


def test_whole_texts_have_the_ids_of_their_words():
    plain, fast = (ByteTokenizer(BYTE_PATH, fast) for fast in (False, True))
    for text in [*(text or "" for _, text in odd_texts()), "new words, every one", "a" + " " * 120_000 + "b"]:
        assert fast.encode(text).tolist() == plain.encode(text).tolist()
    # Only the text with very long white space went word by word.
    assert len(fast._words) <= 1


def test_common_ends():
    rng = random.Random(3)
    for _ in range(2000):
        size = rng.randint(1, 60)
        first, second = (sorted({*rng.sample(range(1, size + 1), rng.randint(1, size)), size}) for _ in range(2))
        shared = sorted({*first} & {*second})
        assert common_ends(first, second) == tuple([ends.index(x) + 1 for x in shared] for ends in (first, second))
    assert common_ends([], []) == ([], [])


def test_links_match_brute_force(docs):
    groups, links = {}, {}
    rows = [(r.doc_id, r.a_ids, r.b_ids, r.groups) for r in align_texts(docs, BYTE_PATH, PIECE_PATH).collect()]
    counts = Counter()
    for key, (i, a, b, ends) in enumerate(rows):
        links[key], groups[key], at, to = Counter(), [], 0, 0
        for x, y in ends:
            groups[key].append(",".join(map(str, a[at:x])) + "|" + ",".join(map(str, b[to:y])))
            links[key].update((p, q) for p in a[at:x] for q in b[to:y])
            at, to = x, y
        counts.update(links[key].keys())
    best = Counter()
    for (p, _), n in counts.items():
        best[p] = max(best[p], n)
    want = Counter()
    for key, (i, a, b, ends) in enumerate(rows):
        spelled = hashlib.sha256(";".join(groups[key]).encode()).hexdigest() if ends else ""
        usual = [(counts[pair], counts[pair] == best[pair[0]], n) for pair, n in links[key].items()]
        want[i, len(a), len(b), len(ends), links[key].total(), sum(n for _, top, n in usual if top), sum(c * n for c, _, n in usual), spelled] += 1
    assert Counter(map(tuple, link_statistics(docs, BYTE_PATH, PIECE_PATH).collect())) == want
    empty = [(r[0], len(r[1])) for r in rows if dict(odd_texts())[r[0]] in (None, "", "▁ changed")]
    assert empty and not any(n for _, n in empty)


def test_hard_negatives_match_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.integers(-3, 9, (240, 6))
    vectors[40:80] = vectors[0]  # ties
    labels = rng.integers(0, 3, 240).tolist()
    rows = [(i, label, v.tolist()) for i, (label, v) in enumerate(zip(labels, vectors))]
    # One label has a single row, and two anchors score zero against everything.
    rows += [(300, 8, [1, 2, 3, 4, 5, 6]), (310, 0, [0] * 6), (320, 1, [])]
    odd = [(330, None, [1] * 6), (340, 1, None), (None, 1, [1] * 6), rows[20], (0, 99, [9] * 6)]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, label int, vector array<long>").select("*", *(F.lit(7).alias(c) for c in CLASHING))
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    want = []
    for anchor, label, vector in rows:
        if anchor % 10 == 0:
            others = sorted((-score(vector, v), i, other) for i, other, v in rows if i != anchor)
            for near, positive in [(-s, i) for s, i, other in others if other == label][:4]:
                inside = [(i, -s) for s, i, other in others if other != label and 50 * near <= -100 * s <= 95 * near][:2]
                want += [(anchor, positive, rank, i, near, s) for rank, (i, s) in enumerate(inside, 1)]
    assert any(near == 0 for *_, near, _ in want)
    got = hard_negatives(table, F.col("vec_id") % 10 == 0, positives=4, negatives=2)
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_empty_tables(spark, codec):
    docs = spark.createDataFrame([], "doc_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, label int, vector array<long>")
    encoded = encode_texts(docs, codec)
    results = [encoded, decode_ids(encoded, codec), align_texts(docs, BYTE_PATH, PIECE_PATH), link_statistics(docs, BYTE_PATH, PIECE_PATH), hard_negatives(vectors, F.lit(True))]
    assert [r.count() for r in results] == [0] * len(results)
