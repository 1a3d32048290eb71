"""Toxicity scores from class-conditional Kneser-Ney models.

One model of word spellings is learnt from toxic documents and one from ordinary
ones. Both discount their own counts of the longest character sequences and fall
back on one set of continuation counts, which they share, so a rare expression tells
only as much as either class has seen of it. A word's evidence is its toxic minus
its ordinary log-likelihood. A document's score comes from its evidence per word and
from its strongest word, weighed by a logistic curve fitted on labelled documents
that the models haven't counted.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from skein.config import load

# Characters in the longest sequence, with ^ and $ marking the ends of a word.
ORDER = 5
DISCOUNT = 0.75
# Labelled documents used at most, of either class.
TRAINING_ROWS = 20_000
# Word evidence a worker remembers before it starts afresh.
REMEMBERED = 200_000


class ToxicityModel:
    """Evidence of words and scores of texts; plain numbers, so it can be sent to workers.

    Of the counts only what they tell is kept: the evidence of every sequence seen, and
    for every context that of a character that neither class has seen after it.
    """

    def __init__(self, counts: dict[str, tuple[int, int]]):
        """``counts``: documents of each class, ordinary first, that hold a character sequence."""
        contexts = defaultdict(lambda: [0, 0, 0, 0])
        shared, shared_contexts = Counter(), defaultdict(lambda: [0, 0])
        for gram, of in counts.items():
            context = contexts[gram[:-1]]
            for k in (0, 1):
                context[k] += of[k]
                context[2 + k] += of[k] > 0
        level = set(counts)
        for length in range(ORDER - 1, 0, -1):
            longer = {g for g in level if len(g) == length + 1}
            shared.update(g[1:] for g in longer)
            level = (level - longer) | {g[1:] for g in longer}
        for gram, n in shared.items():
            shared_contexts[gram[:-1]][0] += n
            shared_contexts[gram[:-1]][1] += 1

        @cache
        def backoff(gram: str) -> float:
            """Shared probability of the last character after the others."""
            lower = backoff(gram[1:]) if len(gram) > 1 else 1 / 500
            if gram[:-1] not in shared_contexts:
                return lower
            total, kinds = shared_contexts[gram[:-1]]
            return (max(shared.get(gram, 0) - DISCOUNT, 0) + DISCOUNT * kinds * lower) / total

        def evidence(gram: str, seen: tuple[int, int]) -> float:
            """Toxic minus ordinary log-probability of the last character after the others."""
            context, lower, logs = contexts[gram[:-1]], backoff(gram[1:] if len(gram) > 1 else gram), []
            for k in (0, 1):
                total = context[k]
                logs.append(math.log((max(seen[k] - DISCOUNT, 0) + DISCOUNT * context[2 + k] * lower) / total if total else lower))
            return logs[1] - logs[0]

        self.grams = {gram: evidence(gram, seen) for gram, seen in counts.items()}
        # Both classes fall back on the same probability of an unseen character, so only their weights for it differ.
        weights = lambda of: [math.log(DISCOUNT * of[2 + k] / of[k]) if of[k] else 0.0 for k in (0, 1)]
        self.unseen = {context: toxic - ordinary for context, (ordinary, toxic) in ((c, weights(of)) for c, of in contexts.items())}
        self.curve = None
        self.words: dict[bytes, float] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"words": {}}

    def word(self, word: bytes) -> float:
        """Evidence of one lower-cased word."""
        total = 0.0
        for gram in spelled(word):
            value = self.grams.get(gram)
            total += self.unseen.get(gram[:-1], 0.0) if value is None else value
        if len(self.words) >= REMEMBERED:
            self.words.clear()
        self.words[word] = total
        return total

    def features(self, text: bytes) -> tuple[float, float]:
        """Evidence per word, bounded, and the strongest word's evidence; zero without words."""
        words = text.lower().split()
        found = list(map(self.words.get, words))
        if None in found:
            found = [self.word(w) if x is None else x for w, x in zip(words, found)]
        return (max(-1.0, min(1.0, sum(found) / len(found))), max(found) / 10) if found else (0.0, 0.0)

    def fit(self, examples: list[tuple[float, float, int]]) -> None:
        """Fit the logistic curve over the two features by Newton's method, either class weighing the same."""
        data = np.array(examples, float).reshape(-1, 3)
        x, y = np.column_stack([np.ones(len(data)), data[:, :2]]), data[:, 2]
        if not 0 < y.sum() < len(y):
            return
        weight = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
        curve = np.zeros(3)
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
            slope = x.T @ (weight * (p - y)) + [0, 0.01, 0.01] * curve
            bend = (x * (weight * p * (1 - p))[:, None]).T @ x + np.diag([1e-6, 0.01, 0.01])
            curve -= np.clip(np.linalg.solve(bend, slope), -5, 5)
        self.curve = curve.tolist()

    def score(self, text: bytes) -> float:
        """0 to 1, higher for toxic texts; 0 for every text if one class had no examples."""
        if self.curve is None:
            return 0.0
        mean, top = self.features(text)
        a, b, c = self.curve
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, a + b * mean + c * top))))


def spelled(word: bytes) -> list[str]:
    """Each character of a word with up to ``ORDER - 1`` before it."""
    marked = f"^{word.decode('utf-8', 'replace')}$"
    return [marked[max(0, i - ORDER) : i] for i in range(2, len(marked) + 1)]


def train_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from labelled documents: ``docs`` has ``doc_id, text``, ``labels`` has ``doc_id, toxic``.

    At most ``rows`` documents of either class are used, chosen by a hash of the id;
    this bounds the model. Two thirds give the counts, the rest fit the curve. Null
    labels and null ids are ignored; null texts count as empty.
    """
    chosen = [labels.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows) for k in (0, 1)]
    chosen = chosen[0].union(chosen[1]).select("doc_id", F.col("toxic").cast("int").alias("toxic"), (F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(3)) == 0).alias("fit"))
    examples = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id").select("text", "toxic", "fit")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = (Counter(), Counter())
            for text, toxic in zip(batch.column(0), batch.column(1)):
                words = set((text.as_py() or "").encode().lower().split())
                grams[toxic.as_py()].update(g for w in words for g in spelled(w))
            every = list({**grams[0], **grams[1]})
            yield pa.RecordBatch.from_arrays([pa.array(every, pa.string()), *(pa.array([of[g] for g in every], pa.int64()) for of in grams)], ["gram", "ordinary", "toxic"])

    counted = examples.where("not fit").select("text", "toxic").mapInArrow(count, "gram string, ordinary long, toxic long")
    counted = counted.groupBy("gram").agg(F.sum("ordinary"), F.sum("toxic")).toPandas()
    model = ToxicityModel({g: (int(a), int(b)) for g, a, b in counted.itertuples(index=False)})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [shared.value.features((t.as_py() or "").encode()) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([*(pa.array([p[i] for p in pairs], pa.float64()) for i in (0, 1)), batch.column(1)], ["mean", "top", "toxic"])

    fitted = examples.where("fit").select("text", "toxic").mapInArrow(weigh, "mean double, top double, toxic int").collect()
    model.fit(sorted(tuple(r) for r in fitted))
    return model


def with_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """``docs`` with the score of every whole text in ``score_col``, which replaces a column of that name.

    A null text counts as empty; empty texts get the score of a text without evidence.
    Repeated rows get equal scores. An empty table gives an empty result.
    """
    docs = docs.drop(score_col)
    at = docs.columns.index(text_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score((t.as_py() or "").encode()) for t in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, score_col])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(score_col, DoubleType())]))


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: a third of all, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of the ``documents`` table, learnt from its ``labels`` outside the held-out third."""
    docs = load(spark, folder, "documents").select("doc_id", "text")
    model = train_toxicity(docs, load(spark, folder, "labels").where(~held_out()))
    scored = with_toxicity(docs, model, score_col="score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""
    model = train_toxicity(docs, labels.where(~held_out()))
    return with_toxicity(docs, model, score_col="_toxicity").where(F.col("_toxicity") < threshold).select(docs.columns)
