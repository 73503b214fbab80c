"""Keep documents that read like trusted ones: counted rules first, then the likelihood ratio of their n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Single words and word pairs are counted in this many hashed slots.
SLOTS = 1 << 16
#: Most trusted documents that the target counts use; those with the smallest hashes of their ids are taken.
TRUSTED = 100_000
#: Occurrences added to each slot's found and expected ones.
PRIOR = 10
#: A text is kept if its n-grams' mean log-likelihood ratio is at least this.
LEAST = -0.1
#: A text fails the counted rules with fewer words, or with a larger share (in per cent) of repeated ones.
FEWEST_WORDS, MOST_REPEATED = 50, 50
SYMBOLS = b"#*$%&|<>"
_MIX = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(words: list[bytes]) -> np.ndarray:
    from xxhash import xxh3_64_intdigest

    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def slots_of(hashes: np.ndarray) -> np.ndarray:
    """The slots of a text's words and of its pairs of neighbouring words."""
    grams = np.concatenate([hashes, (hashes[:-1] ^ (hashes[:-1] >> np.uint64(31))) * _MIX + hashes[1:]])
    return ((grams * _MIX) >> np.uint64(48)).astype(np.int64)


def repeated_words(hashes: np.ndarray) -> int:
    """Words that lie in a run of three words found twice or more."""
    if len(hashes) < 4:
        return 0
    runs = hashes * _MIX
    runs = ((runs[:-1] ^ (runs[:-1] >> np.uint64(29))) + hashes[1:]) * _MIX
    runs = (runs[:-1] ^ (runs[:-1] >> np.uint64(32))) * _MIX + hashes[2:]
    _, which, times = np.unique(runs, return_inverse=True, return_counts=True)
    again = np.flatnonzero(times[which] > 1)
    inside = np.zeros(len(hashes), dtype=bool)
    for shift in range(3):
        inside[again + shift] = True
    return int(inside.sum())


def measure(text: bytes, words: list[bytes], hashes: np.ndarray) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, lines that repeat an earlier one, and repeated words of a text."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), len(b"".join(words).decode("utf-8", "replace")), len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(hashes))


def count_slots(docs: DataFrame, trusted: DataFrame, most: int = TRUSTED) -> np.ndarray:
    """How often each slot occurs in all of ``docs`` (row 0) and in the trusted ones (row 1)."""
    chosen = (trusted.where("doc_id is not null").select(F.col("doc_id").alias("__trusted")).distinct()
              .orderBy(F.xxhash64("__trusted"), "__trusted").limit(most))
    # At most ``most`` ids.
    marked = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(
        F.broadcast(chosen), F.col("doc_id") == F.col("__trusted"), "left").select("text", F.col("__trusted").isNotNull().alias("good"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, SLOTS), dtype=np.int64)
        for batch in batches:
            for text, good in zip(batch.column(0), batch.column(1).to_pylist()):
                slots = slots_of(word_hashes((text.as_py() or b"").split()))
                np.add.at(sums[0], slots, 1)
                if good:
                    np.add.at(sums[1], slots, 1)
        seen = np.flatnonzero(sums[0])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (seen, sums[0][seen], sums[1][seen])], ["slot", "corpus", "target"])

    counted = marked.mapInArrow(count, "slot bigint, corpus bigint, target bigint").groupBy("slot").agg(F.sum("corpus"), F.sum("target"))
    found = np.zeros((2, SLOTS), dtype=np.int64)
    for slot, corpus, target in counted.collect():  # one row per slot, whatever the size of the corpus
        found[:, slot] = corpus, target
    return found


def log_ratios(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The logarithm of each slot's occurrences in the target over those expected if it were like the corpus.
    ``PRIOR`` more of both keep slots that few trusted texts could hold from saying much."""
    expected = corpus * (target.sum() / max(corpus.sum(), 1))
    return np.log((target + PRIOR) / (expected + PRIOR)).astype(np.float32)


def keep_likely(docs: DataFrame, trusted: DataFrame, least: float = LEAST, most_trusted: int = TRUSTED) -> DataFrame:
    """Judge every row of ``docs`` (``doc_id``, ``text``) by counted rules and by its likeness to ``trusted`` documents
    (``doc_id``).

    Returns ``doc_id``, ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines`` (lines equal to an
    earlier one), ``n_repeat_words`` (words in runs of three found again), ``base_failed`` (too few words, or half of
    them repeated), ``likeness`` (mean log-likelihood ratio of the text's words and word pairs between the trusted
    texts and the whole corpus) and ``kept``: no rule failed and ``likeness`` is at least ``least``.

    The corpus counts cover every document, the target counts at most ``most_trusted``. Both are sums over a fixed
    number of hashed slots, so the model stays small. NULL and empty texts have no words and fail. Without trusted
    documents likeness is 0 and only the rules decide. Repeated rows are judged each. Reruns agree."""
    ratios = docs.sparkSession.sparkContext.broadcast(log_ratios(*count_slots(docs, trusted, most_trusted)))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                text = text.as_py() or b""
                words = text.split()
                hashes = word_hashes(words)
                likeness = float(ratios.value[slots_of(hashes)].mean(dtype=np.float64)) if words else 0.0
                found = measure(text, words, hashes)
                failed = found[0] < FEWEST_WORDS or 100 * found[4] > MOST_REPEATED * found[0]
                rows.append((*found, failed, likeness, not failed and likeness >= least))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(x, kind) for x, kind in zip(zip(*rows) if rows else [[]] * 8, kinds)]], names)

    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "likeness", "kept"]
    kinds = [pa.int64()] * 5 + [pa.bool_(), pa.float64(), pa.bool_()]
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary")).mapInArrow(
        judge, "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
               "base_failed boolean, likeness double, kept boolean")


def keep_likely_job(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every document, with those rated good and not toxic as trusted ones."""
    trusted = spark.read.parquet(f"{root}/labels.parquet").where("quality = 1 and toxic = 0")
    return keep_likely(spark.read.parquet(f"{root}/documents.parquet"), trusted)
