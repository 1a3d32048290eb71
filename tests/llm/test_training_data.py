"""Training-data operators against brute force, exact round trips and held-out accuracy.

All texts, labels and credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from skein.llm.byte_bpe import SPLIT_PATTERN, ByteTokenizer, encode_texts, token_digests
from skein.llm.exact_dedup import exact_groups, without_exact_copies
from skein.llm.html_text import extract_pages
from skein.llm.packing import hilbert_keys, pack_documents
from skein.llm.passage_dedup import chains, shared_passages
from skein.llm.secret_scan import KNOWN_SHAPES, redact_secrets, secret_spans, spelled
from skein.llm.simhash import fingerprint, simhash_groups, within_distance, without_near_copies
from skein.llm.toxicity import ToxicityModel, train_toxicity, with_toxicity
from skein.llm.vector_search import best_in_shard, quantized, top_k

WORDS = ["".join(random.Random(i).choices("abcdefghilmnoprstu", k=2 + i % 7)) for i in range(800)]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng: random.Random, n: int) -> list[str]:
    return [WORDS[int(len(WORDS) * rng.random() ** 2)] for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None]]:
    """Nulls, empty and long texts, exact copies, copies with other case and with one changed word."""
    rng = random.Random(5)
    rows = [(i, " ".join(prose(rng, rng.choice([0, 1, 2, 5, 80, 200])))) for i in range(60)]
    long = prose(rng, 20_000)
    rows += [(60, " ".join(long)), (61, " ".join(long[:9000] + ["changed"] + long[9001:])), (62, None), (63, ""), (64, "É é A a")]
    rows += [(65, "é é a a"), (66, "É é a a"), (67, rows[60][1].upper())] + [(70 + i, "the same text over and over") for i in range(30)]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None, "s", len(t or "")) for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def normal(text: str | None) -> str:
    return (text or "").encode().lower().decode()


@pytest.mark.parametrize("weak", [False, True])
def test_exact_groups_compare_bytes(docs, texts, weak):
    """With a hash that puts most texts together, bytes alone tell them apart."""
    options = {"content_hash": lambda c: F.substring(F.md5(c), 1, 1)} if weak else {}
    rows = exact_groups(docs, keep="largest", **options).collect()
    for r in rows:
        same = [i for i, t in texts if normal(t) == normal(dict(texts)[r.doc_id])]
        assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), r.doc_id == max(same))
        assert r.text_sha256 == hashlib.sha256(normal(dict(texts)[r.doc_id]).encode()).hexdigest()
    assert len(rows) == len(texts)


def test_fingerprints_and_groups_match_brute_force(docs, texts):
    rows = {r.doc_id: r for r in simhash_groups(docs).collect()}
    prints = {i: fingerprint((t or "").encode()) for i, t in texts}
    for i, t in texts[:20]:
        words = normal(t).split()
        shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert rows[i].fingerprint == f"{want:016x}"
    label = {i: i for i in prints}
    for _ in prints:
        new = {i: min(label[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
        if new == label:
            break
        label = new
    assert {i: r.component_id for i, r in rows.items()} == label
    assert rows[60].component_id == rows[61].component_id


@pytest.mark.parametrize("bits", [0, 1, 3, 6])
def test_bit_sliced_distances(bits):
    prints = np.random.default_rng(1).integers(0, 2**63, 130).astype(np.uint64)
    prints = np.concatenate([prints, prints[:40] ^ np.uint64(0b1011), prints[:9]])
    assert (within_distance(prints, bits) == (np.bitwise_count(prints[:, None] ^ prints) <= bits)).all()


def test_toxicity_model_keeps_its_size():
    model = ToxicityModel({"^a": (3, 1), "^ab": (2, 0), "^ac": (0, 4)})
    size = len(model.grams)
    evidence = [model.word(word) for word in (b"ad", b"zq", b"ab")]
    assert len(model.grams) == size == 3
    # After "^a" toxic texts had one kind of character in 4 and ordinary ones one in 2.
    assert abs(evidence[0] - model.grams["^a"] - math.log(2 / 4)) < 1e-12
    assert evidence[1] == model.unseen["^"] and evidence[2] < evidence[0]


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(600):
        words = prose(rng, rng.randint(20, 200))
        if i % 5 == 0:
            words[rng.randrange(len(words))] = "zqx" + rng.choice(["er", "ing", "ed", "s", "or"]) + rng.choice(WORDS)
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 5 == 0)))
    docs, labels = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    model = train_toxicity(docs, labels.where("doc_id % 3 != 1"))
    scored = with_toxicity(docs.where("doc_id % 3 = 1"), model).collect()
    right = sum((r.toxicity >= 0.7) == (r.doc_id % 5 == 0) for r in scored)
    assert right >= 0.97 * len(scored)
    assert [r.toxicity for r in with_toxicity(docs.limit(3), train_toxicity(docs, labels.where("toxic = 0"))).collect()] == [0.0] * 3


def test_passages_with_an_edit_are_found(spark):
    rng = random.Random(3)
    passage, rows, holders = prose(rng, 60), [(900, None), (901, "short")], set()
    for i in range(40):
        words = [f"{w}{rng.randrange(99)}" for w in prose(rng, rng.randint(0, 300))]
        if i % 4 == 0:
            at = rng.randint(0, len(words))
            words[at:at] = passage[:30] + (["edited"] if i % 8 else passage[30:31]) + passage[31:]
            holders.add(i)
        rows.append((i, " ".join(words)))
    found = shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found} | {r.source_id for r in found} == holders
    assert all(r.end_word - r.start_word == 60 for r in found)
    assert chains([(0, 9), (5, 14), (10, 2), (11, 19)])[0] == [(0, 9), (5, 14), (11, 19)]


def test_passages_of_one_pair_are_told_apart(spark):
    rng = random.Random(8)
    unlike = lambda n: [f"{w}{rng.randrange(10**6)}" for w in prose(rng, n)]
    first, second, third = unlike(99), unlike(75), unlike(52)
    rows = [(i, " ".join(unlike(30) + first + unlike(200) + second + unlike(20) + third + unlike(9))) for i in range(2)]
    found = shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.start_word, r.end_word, r.source_start, r.source_end, r.similarity) for r in found) == [
        (30, 129, 30, 129, 1.0), (329, 404, 329, 404, 1.0), (424, 476, 424, 476, 1.0)
    ]


def test_passages_whose_parts_stand_in_earlier_texts_are_found(spark):
    rng = random.Random(9)
    unlike = lambda n: [f"{w}{rng.randrange(10**6)}" for w in prose(rng, n)]
    rows, want = [], []
    for i in range(0, 80, 4):
        passage = unlike(60)
        parts = [passage[:30], passage[30:], passage, passage]
        rows += [(i + k, " ".join(unlike(40) + part + unlike(40))) for k, part in enumerate(parts)]
        want.append((i + 3, 40, 100, i + 2, 40, 100, 1.0))
    assert sorted(map(tuple, shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect())) == want


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.integers(-9, 9, (300, 8))
    vectors[50:150] = vectors[0]
    rows = [(int(i), v.tolist()) for i, v in enumerate(vectors)]
    df = spark.createDataFrame([*rows, (900, None)], "vec_id long, vector array<long>")
    got = sorted(map(tuple, top_k(df, df.where("vec_id % 20 = 0"), 5).collect()))
    want = []
    for q in range(0, 300, 20):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        want += [(q, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)]
    assert got == sorted(want)
    odd = spark.createDataFrame([([0.5, -0.01],), ([None, 1.0],), ([float("nan")],), ([float("inf")],), (None,)], "v array<float>")
    assert [r[0] for r in odd.select(quantized("v")).collect()] == [[32, -1], None, None, None, None]
    assert len(best_in_shard(np.arange(1), vectors[:1], np.arange(1), vectors[:1], 5)[0]) == 0


def test_known_secrets_match_patterns_and_random_ones_are_added(spark):
    rng = random.Random(6)
    random_text = lambda n: "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=n))
    key = "AKIA" + "Z9" * 8
    rows = ["password=abcdefghijkl", "Token: secret: abcdefghijklmnop", f"é {key} é {key[:17]}", "x" * 9 + "0123456789abcdef0", 'API_KEY = "aB/+=.-_0123"', None, ""]
    rows += [" ".join("".join(prose(rng, 5)) for _ in range(4)) + f" {random_text(40)} end" for _ in range(300)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "doc_id long, text string")
    found = secret_spans(df).select("doc_id", spelled("known_spans").alias("known"), spelled("secret_spans").alias("every")).orderBy("doc_id").collect()
    for r in found:
        spans = []
        for rank, (kind, pattern, shortest, group) in enumerate(KNOWN_SHAPES):
            for m in re.finditer(pattern, rows[r.doc_id] or "", re.A):
                if len(m[group]) >= shortest:
                    spans.append((m.start(), rank, f"{kind}:{m.start()}:{m.end()}"))
        assert r.known == ",".join(s for *_, s in sorted(spans))
    assert sum("random" in r.every for r in found) > 270
    masked = redact_secrets(spark.createDataFrame([(1, f"é a {key} b", None, None, 0)], SCHEMA)).first()
    assert (masked.text, masked.n_chars) == ("é a [SECRET] b", 14)


def test_random_values_of_any_alphabet_are_found(spark):
    """Made-up keys: after a name and an equals sign, lower-case with digits, letters only, and hex in groups."""
    rng = random.Random(11)
    lower, upper, digits = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    draw = lambda letters, n: "".join(rng.choices(letters, k=n))
    makers = [
        lambda: "AWS_SECRET_ACCESS_KEY=" + draw(lower + upper + digits, 40), lambda: draw(lower + digits, 40),
        lambda: draw(lower + upper, 40), lambda: "-".join(draw("0123456789abcdef", n) for n in (8, 4, 4, 4, 12)),
    ]
    rows = [(i, " ".join("".join(prose(rng, 5)) for _ in range(4)) + f" {makers[i % 4]()} end") for i in range(800)]
    found = secret_spans(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", spelled("secret_spans").alias("every")).collect()
    counts = [sum("random" in r.every for r in found if r.doc_id % 4 == k) for k in range(4)]
    assert min(counts) > 150, counts


def test_tokens_match_tiktoken_and_decode_to_the_text(docs, texts):
    import base64

    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    plain = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng, codec = random.Random(0), ByteTokenizer(path)
    for _ in range(3000):
        text = "".join(rng.choices("ab AB  \n\t'sdtl19.,!-=…éß\u0085日本🙂", k=rng.randint(0, 30)))
        ids = codec.encode(text)
        assert ids.tolist() == plain.encode_ordinary(text) and codec.decode(ids) == text
    for r in token_digests(docs, path).collect():
        ids = plain.encode_ordinary(dict(texts)[r.doc_id] or "")
        assert r.n_tokens == len(ids) and r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256((dict(texts)[r.doc_id] or "").encode()).hexdigest()
    assert codec.offsets(codec.encode("🙂"))[0] == (0, 1)
    assert encode_texts(docs.where("doc_id = 64"), path).first().offsets[-1].stop == 7


def test_pages_follow_their_host(spark):
    page = '<body><nav><a href=x>Menu</a></nav><div class="post-{0}"><h1>Title {0} &amp; more</h1><p>First  words<br>here.<p>Second.</div><div class="comments">Nice!</div><footer>c</footer>'
    rows = [(i, "http://a.example/x", page.format(i)) for i in range(5)] + [(8, None, None), (9, "http://b.example", "")]
    found = {r.page_id: r.text for r in extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Title {i} & more\nFirst words here.\nSecond." for i in range(5)} | {8: "", 9: ""}


def test_comments_inside_an_article_do_not_cost_its_heading(spark):
    page = "<article><h1>Title {0}</h1><div class=body><p>Some text of page {0}.</p></div><div class=comments><p>A comment longer than the title.</p></div></article>"
    pages = spark.createDataFrame([(i, f"http://a.org/{i}", page.format(i)) for i in range(3)], "page_id long, url string, html string")
    assert sorted(r.text for r in extract_pages(pages).collect()) == [f"Title {i}\nSome text of page {i}." for i in range(3)]


def test_packing_places_every_token_once(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    ids = {i: [*plain.encode(t or "", add_special_tokens=False).ids, 0] for i, t in texts}
    pieces = pack_documents(docs, path).orderBy("sequence_id", "offset").collect()
    ends, covered = {}, {i: 0 for i in ids}
    for p in pieces:
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
        part = np.array(ids[p.doc_id][p.start : p.start + p.length], "<u4")
        assert len(part) == p.length and zlib.crc32(part.tobytes()) == p.ids_crc32
        covered[p.doc_id] += p.length
    assert covered == {i: len(x) for i, x in ids.items()}
    assert all(n <= 1024 and n.bit_count() == 1 for n in ends.values())


def test_hilbert_neighbours_touch():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    path = grid[np.argsort(hilbert_keys(grid, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_filters_keep_columns_and_one_of_each_group(docs, texts):
    left = without_exact_copies(docs)
    assert left.columns == docs.columns and left.count() == len({normal(t) for _, t in texts})
    near = without_near_copies(docs)
    assert near.columns == docs.columns and near.where("doc_id in (60, 61, 67)").count() == 1
