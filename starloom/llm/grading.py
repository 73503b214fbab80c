"""Grade documents with an ordinal regression on hashed text features, and select the good ones."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from operator import eq
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Slots of the hashed feature space.
FEATURES = 1 << 18
#: Most rated documents that a fit uses; those with the smallest hashes of their ids are taken.
SAMPLE = 8_000
#: Standard deviations by which a feature must be over-represented in the lower grades to get a weight.
SIGNIFICANT = 6.0
STEPS = 200
#: A text is rejected only if its own words at least halve the odds of the best grade.
EVIDENCE = float(np.log(2))


def features(text: str | None) -> np.ndarray:
    """Slots of the distinct words of ``text``, of their first four and last three bytes, and of the share
    of words (in tenths) that repeat the word before."""
    words = (text or "").encode().lower().split()
    distinct = set(words)
    found = {crc32(w) for w in distinct}
    found.update([crc32(w[:4], 1) for w in distinct])
    found.update([crc32(w[-3:], 2) for w in distinct])
    found.add(crc32(b"%d" % (10 * sum(map(eq, words, islice(words, 1, None))) // max(len(words), 1)), 3))
    return np.fromiter(found, np.int64, len(found)) % FEATURES


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class OrdinalModel:
    """Shared feature weights and rising thresholds: grades above ``k`` have the probability
    ``sigmoid(score - thresholds[k])``."""

    weights: np.ndarray
    thresholds: np.ndarray

    def score(self, slots: np.ndarray) -> float:
        return float(self.weights[slots].sum())

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """Probability of a grade above each threshold; a row per score."""
        return _sigmoid(np.asarray(scores)[:, None] - self.thresholds)


def telling(slots: np.ndarray, owner: np.ndarray, grades: np.ndarray) -> np.ndarray:
    """Whether each feature occurs in the lower grades more often than chance allows, below any threshold."""
    seen = np.bincount(slots, minlength=FEATURES)
    found = np.zeros(FEATURES, dtype=bool)
    for top in range(int(grades.max(initial=0))):
        low = grades <= top
        share = low.mean()
        excess = np.bincount(slots[low[owner]], minlength=FEATURES) - seen * share
        found |= excess > SIGNIFICANT * np.sqrt(np.maximum(seen * share * (1 - share), 1))
    return found


def fit_ordinal(rows: list[np.ndarray], grades: np.ndarray, penalty: float = 1e-6, rate: float = 0.3) -> OrdinalModel:
    """Maximum likelihood of the cumulative-link model over documents' slots and grades 0, 1, ...

    Only telling features get a weight, so a clean text of any length keeps the score 0 and with it the
    grades' base rates. Every step looks at all rows and moves each weight at its own rate (Adam)."""
    top = int(grades.max(initial=1))
    params = np.zeros(FEATURES + top)
    if not len(rows):
        return OrdinalModel(params[:FEATURES].astype(np.float32), params[FEATURES:])
    slots = np.concatenate(rows)
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    use = telling(slots, owner, grades)[slots]
    slots, owner = slots[use], owner[use]
    below = np.cumsum(np.bincount(grades, minlength=top + 1) + 0.5)[:-1] / (len(rows) + 0.5 * (top + 1))
    params[FEATURES:] = np.log(below / (1 - below))
    mean, spread = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, STEPS + 1):
        cuts = np.concatenate([[-np.inf], params[FEATURES:], [np.inf]])
        scores = np.bincount(owner, params[slots], len(rows))
        upper, lower = _sigmoid(cuts[grades + 1] - scores), _sigmoid(cuts[grades] - scores)
        chance = np.maximum(upper - lower, 1e-9) * len(rows)
        slope = np.zeros_like(params)
        slope[:FEATURES] = np.bincount(slots, (1 - upper - lower)[owner], FEATURES) / len(rows)
        slope[FEATURES:] -= np.bincount(grades, upper * (1 - upper) / chance, top + 1)[:-1]
        slope[FEATURES:] += np.bincount(grades, lower * (1 - lower) / chance, top + 1)[1:]
        slope[:FEATURES] += penalty * params[:FEATURES]
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope ** 2
        params -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-4)
        params[FEATURES:] = np.sort(params[FEATURES:])
    return OrdinalModel(params[:FEATURES].astype(np.float32), params[FEATURES:])


def rated(docs: DataFrame, ratings: DataFrame, sample: int = SAMPLE) -> tuple[list[np.ndarray], np.ndarray]:
    """Features and grades of at most ``sample`` documents that ``ratings`` (``doc_id``, ``grade``) covers."""
    chosen = (ratings.where("doc_id is not null and grade is not null").groupBy("doc_id").agg(F.min("grade").alias("grade"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    # At most ``sample`` rows.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "grade": batch["grade"],
                                "slots": [features(t).astype("<i4").tobytes() for t in batch["text"]]})

    found = texts.mapInPandas(extract, "doc_id bigint, grade int, slots binary").collect()
    found.sort(key=lambda r: (r["doc_id"], r["grade"], bytes(r["slots"])))
    return [np.frombuffer(r["slots"], "<i4").astype(np.int64) for r in found], np.array([r["grade"] for r in found], int)


def grade_documents(docs: DataFrame, ratings: DataFrame, least: float = 0.7, sample: int = SAMPLE) -> DataFrame:
    """Grade every row of ``docs`` (``doc_id``, ``text``) by what ``ratings`` (``doc_id``, integer ``grade`` from
    0, the worst) says about some of them.

    Returns the columns of ``docs`` (but for those named like the following) and ``expected_grade``, ``top_probability`` (of the best grade) and
    ``kept``: false if that is below ``least`` and the text's own words speak against it. So a low share of good
    ratings alone rejects nothing. The model is fitted on at most ``sample`` rated documents and
    sent to the executors (one megabyte); every document is then scored on its whole text. NULL and empty
    texts get the base rates. Without any rating all documents are kept. Reruns agree."""
    docs = docs.drop("expected_grade", "top_probability", "kept")
    rows, grades = rated(docs, ratings, sample)
    model = fit_ordinal(rows, grades) if len(set(grades.tolist())) > 1 else None
    if model is None:
        return docs.withColumns({"expected_grade": F.lit(None).cast("double"), "top_probability": F.lit(1.0), "kept": F.lit(True)})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("expected double, top double, kept boolean")
    def judge(texts: pd.Series) -> pd.DataFrame:
        scores = np.array([shared.value.score(features(t)) for t in texts])
        tails = shared.value.tails(scores)
        top = tails[:, -1]
        return pd.DataFrame({"expected": tails.sum(axis=1), "top": top, "kept": (top >= least) | (scores > -EVIDENCE)})

    judged = docs.withColumn("__grade", judge("text"))
    return judged.select(*docs.columns, F.col("__grade.expected").alias("expected_grade"),
                         F.col("__grade.top").alias("top_probability"), F.col("__grade.kept").alias("kept"))


def ratings_of(labels: DataFrame) -> DataFrame:
    """Grades from two judgements: 0 for poor text, 1 for sound but toxic text, 2 for good text."""
    return labels.select("doc_id", F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1)
                         .when((F.col("quality") == 1), 2).alias("grade"))


def grade_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Expected grade of every document, the chance that it is good, and whether it is kept."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return grade_documents(docs, ratings_of(spark.read.parquet(f"{root}/labels.parquet"))).drop("text")
