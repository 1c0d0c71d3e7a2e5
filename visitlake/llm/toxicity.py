"""Toxicity of documents from their highest-scoring passages.

Every word has a log-odds score: how much likelier it is in toxic than in
other labelled documents. Words share evidence through their stems: the share
of toxic documents with a stem is the Dirichlet prior of the longer stems and
words below it, so rare and new inflections are judged by what is known of the
stem. A linear-time scan finds all maximal scoring passages of a document. A
word repeated within a passage is no further evidence there, but it counts anew
in every other passage.

Long documents reach higher scores by chance alone. Passages are therefore
measured against the extreme-value law of clean text, under which the expected
number of passages of score ``s`` in ``n`` words is ``K * n * exp(-lambda * s)``,
and the excess over it is turned into a probability on the labelled documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitlake.llm.words import alphanumeric_words
from visitlake.session import job, stored
from visitlake.sources.tables import read_table

_STEMS = (4, 5, 6)  # bytes
_RARE = 5  # documents with a stem or word below which it is judged by the shorter stem alone
_PASSAGES = "score double, passages array<struct<first:bigint,last:bigint,score:double>>"


def stems(word: bytes) -> list[bytes]:
    """A word's stems from short to long, marked as such, then the word itself."""
    return [b"%b*" % word[:n] for n in _STEMS if len(word) > n] + [word]


def maximal_passages(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """(first, one past the last, score) of every maximal scoring run, in linear time.

    A run is maximal if it has a positive score, all of its parts score less
    and no longer run around it does the same. Runs never overlap. Each one
    remembers the nearest earlier run that starts from a lower total, so that
    the search for one to join skips those between them.
    """
    total = np.concatenate(([0.0], np.cumsum(scores)))
    runs: list[tuple[int, int, float, float, int]] = []  # first, last, total before, total after, nearest lower run
    for at in np.flatnonzero(scores > 0).tolist():
        first, before, after = at, float(total[at]), float(total[at + 1])
        k = len(runs) - 1
        while True:
            while k >= 0 and runs[k][2] >= before:
                k = runs[k][4]
            if k < 0 or runs[k][3] >= after:
                runs.append((first, at + 1, before, after, k))
                break
            first, _, before, _, lower = runs[k]
            del runs[k:]
            k = lower
    return [(first, last, after - before) for first, last, before, after, _ in runs]


def score_without_repeats(words: list[bytes], scores: np.ndarray, neutral: float) -> float:
    """The highest score of any part of a passage in which each word speaks for it once and is neutral when repeated."""
    speaking = np.flatnonzero(scores > 0).tolist()
    total = np.concatenate(([0.0], np.cumsum(scores)))
    if len({words[at] for at in speaking}) == len(speaking):
        return float(total[-1])
    best, end, last = 0.0, 0, {}
    starts, sums = np.zeros(0, np.int64), np.zeros(0)  # of the parts that end here and can still become the best
    for at in speaking:
        fresh = starts > last.get(words[at], -1)
        sums = np.append(sums + (total[at] - total[end]) + np.where(fresh, scores[at], neutral), scores[at])
        starts = np.append(starts, at)
        later = np.maximum.accumulate(np.append(sums, 0.0)[::-1])[::-1][1:]
        starts, sums = starts[sums > later], sums[sums > later]  # a later start that is as good stays as good
        best, end, last[words[at]] = max(best, float(sums[0])), at + 1, at
    return best


class WordScores(dict):
    """Scores of words, filled in as they are asked for."""

    def __init__(self, known: dict[bytes, float], other: float, most: int = 500_000):
        super().__init__()
        self.known, self.other, self.most = known, other, most

    def __missing__(self, word: bytes) -> float:
        score = next((self.known[s] for s in reversed(stems(word)) if s in self.known), self.other)
        if len(self) >= self.most:
            self.clear()
        self[word] = score
        return score


@dataclass
class ToxicityModel:
    """Scores of stems and words, the extreme-value law of clean text and the map from excess to probability."""

    known: dict[bytes, float]
    other: float
    decay: float = 1.0
    rate: float = 1e-4
    offset: float = 0.0
    slope: float = 1.0

    def excess(self, words: int, passages: list[tuple[int, int, float]]) -> float:
        """How far the passages together exceed what ``words`` words of clean text reach by chance."""
        chance = np.log(self.rate * max(words, 1))
        over = [self.decay * s - chance for _, _, s in passages]
        return float(np.log1p(sum(x for x in over if x > 0)))

    def probability(self, excess: float) -> float:
        return float(1 / (1 + np.exp(-(self.offset + self.slope * excess))))

    def judge(self, texts: Iterator[str | None]) -> Iterator[tuple[int, list[tuple[int, int, float]], float]]:
        """Number of words, maximal passages and excess of each text."""
        scores = WordScores(self.known, self.other)
        for text in texts:
            words = alphanumeric_words(text)
            each = np.fromiter(map(scores.__getitem__, words), np.float64, len(words))
            passages = [(a, b, score_without_repeats(words[a:b], each[a:b], self.other)) for a, b, _ in maximal_passages(each)]
            yield len(words), passages, self.excess(len(words), passages)


def surprise(hits: int, rows: int, share: float) -> float:
    """Bound on -log of the chance that ``rows`` rows with an expected ``share`` of hits stray as far as these."""
    parts = ((hits, rows * share), (rows - hits, rows * (1 - share)))
    return float(sum(n * np.log(n / expected) for n, expected in parts if n))


def score_stems(counts: pd.DataFrame, toxic_docs: int, docs: int, strength: float = 10.0) -> tuple[dict[bytes, float], float]:
    """Log-odds of stems and words from their (name, toxic, docs) document counts, and that of all others.

    Where a share may differ from that of the shorter stem by chance, or hardly
    differs, the shorter stem's score holds.
    """
    base = (toxic_docs + 1) / (docs + 2)
    drift = 0.1  # what a neutral word takes from a passage
    logit = lambda p: float(np.log(p / (1 - p)) - np.log(base / (1 - base)))
    rare = float(np.log(max(1, len(counts)))) + 3  # so that none of so many names differs by chance
    shares = {n: (t, d) for n, t, d in counts.itertuples(index=False)}
    found: dict[bytes, float] = {}
    posterior: dict[bytes, float] = {}
    for name in sorted(shares, key=lambda n: (not n.endswith(b"*"), len(n))):
        shorter = [s for s in stems(name.removesuffix(b"*"))[:-1] if s != name and s in posterior]
        prior = posterior[shorter[-1]] if shorter else base
        toxic, seen = shares[name]
        posterior[name] = (toxic + strength * prior) / (seen + strength)
        if surprise(toxic, seen, prior) > rare and abs(logit(posterior[name]) - logit(prior)) > 0.5:
            found[name] = logit(posterior[name]) - drift
        elif shorter and shorter[-1] in found:
            found[name] = found[shorter[-1]]
    return found, -drift


@F.pandas_udf(T.LongType())
def copy_key(texts: pd.Series) -> pd.Series:
    """The smallest hash of five consecutive words, which most near copies of a text share."""

    def one(text: str) -> int:
        words = alphanumeric_words(text)
        return min((xxhash.xxh64_intdigest(b" ".join(words[k : k + 5])) >> 1 for k in range(max(1, len(words) - 4))))

    return texts.map(one)


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "toxic", most_rows: int = 50_000) -> ToxicityModel:
    """Learn from labelled documents; a random ``most_rows`` of them at most, copies
    and most near copies of a text once, so that no word gains weight from them.

    Words are scored on two thirds of the sample; the law of clean text and the
    map to a probability come from the rest, where words are met as in new text.

    Rows without a label are left out. Without any labelled document every
    text has the same probability, one half.
    """
    labels = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(F.col(id_col).alias("_id"), F.col(label_col).alias("_toxic"))
    share = min(1.0, most_rows / max(1, labels.count()))
    drawn = labels.where(F.pmod(F.xxhash64("_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    sample = stored(
        docs.select(F.col(id_col).alias("_id"), F.coalesce("text", F.lit("")).alias("text"))
        .join(F.broadcast(drawn), "_id")  # most_rows short rows
        .groupBy(copy_key("text"), "_toxic")
        .agg(F.min("text").alias("text"))
        .withColumn("toxic", F.col("_toxic").cast("int")),
        "labelled",
    ).select("text", "toxic", (F.pmod(F.xxhash64(F.lit(1), "text"), F.lit(3)) == 0).alias("apart"))
    learned, apart = sample.where("not apart"), sample.where("apart")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs_with, toxic_with = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                names = {s for w in set(alphanumeric_words(text.as_py())) for s in stems(w)}
                docs_with.update(names)
                if toxic:
                    toxic_with.update(names)
        names = list(docs_with)
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.binary()), pa.array([toxic_with[n] for n in names], pa.int64()), pa.array(docs_with.values(), pa.int64())],
            ["name", "toxic", "docs"],
        )

    counts = (
        learned.mapInArrow(count, "name binary, toxic bigint, docs bigint")
        .groupBy("name")
        .agg(F.sum("toxic").alias("toxic"), F.sum("docs").alias("docs"))
        .where(F.col("docs") >= _RARE)
        .toPandas()
    )
    number, toxic = learned.agg(F.count("*"), F.sum("toxic")).first()
    if not number:
        return ToxicityModel({}, -1.0, slope=0.0)
    counts["name"] = counts["name"].map(bytes)
    model = ToxicityModel(*score_stems(counts, toxic, number))
    known = docs.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            judged = list(known.value.judge(t.as_py() for t in batch.column(0)))
            best = [max((s for _, _, s in p), default=0.0) for _, p, _ in judged]
            sums = [sum(s for _, _, s in p) for _, p, _ in judged]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array([n for n, _, _ in judged], pa.int64()), pa.array(best, pa.float64()), pa.array([len(p) for _, p, _ in judged], pa.int64()), pa.array(sums, pa.float64())],
                ["toxic", "words", "best", "passages", "total"],
            )

    rows = stored(apart.mapInArrow(measure, "toxic int, words bigint, best double, passages bigint, total double"), "measured").toPandas()
    clean = rows[rows.toxic == 0]
    found = int(clean.passages.sum())
    model.decay = float((found + 1) / (clean.total.sum() + 1))  # scores of chance passages fall off exponentially
    model.rate = float((found + 1) / (clean.words.sum() + 1))
    over = np.log1p(np.maximum(0, model.decay * rows.best - np.log(model.rate * np.maximum(rows.words, 1))) * (rows.best > 0))
    model.offset, model.slope = fit_logistic(over.to_numpy(), rows.toxic.to_numpy())
    return model


def fit_logistic(x: np.ndarray, y: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Offset and slope of a slightly damped logistic regression on one value."""
    design = np.stack([np.ones_like(x), x], axis=1)
    weights = np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        curve = (design * (p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2)
        weights += np.clip(np.linalg.solve(curve, design.T @ (y - p) - 1e-2 * weights), -5, 5)
    return float(weights[0]), float(weights[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add score (probability of being toxic) and passages (runs of words that speak for it) to every document.

    Missing and empty texts have no passages and the score of clean text.
    Columns of these names in ``docs`` are replaced.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(_PASSAGES)
    def judge(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            judged = list(known.value.judge(batch))
            yield pd.DataFrame(
                {
                    "score": [known.value.probability(excess) for _, _, excess in judged],
                    "passages": [[{"first": a, "last": b, "score": s} for a, b, s in p] for _, p, _ in judged],
                }
            )

    return docs.drop("score", "passages").withColumn("_judged", judge(text_col)).select("*", "_judged.*").drop("_judged")


def held_out(id_col: str = "doc_id") -> Column:
    """A third of all documents, by the checksum of their id, from which no label is learned."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


@job
def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being toxic, learned from the labelled documents that are not held out."""
    docs = read_table(spark, folder, "documents")
    model = fit_toxicity(docs, read_table(spark, folder, "labels").where(~held_out()))
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
