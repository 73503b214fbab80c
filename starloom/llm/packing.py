"""Pack tokenized documents into training sequences of fixed length with little padding."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom import runtime
from starloom.llm import tokenizer
from starloom.llm.positions import bucket_of, running_total, shuffle_key

#: Id that ends every document.
END_ID = 1
#: Piece lengths are planned in steps of this many tokens, so a plan has at most sequence / 16 classes.
STEP = 16
#: The linear program is done when its solution is proven to be within this share of the best.
LEAST_GAIN = 1e-3


def best_pattern(values: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable way to fill ``capacity`` units with pieces of 1, 2, ... units worth ``values``
    (index 0 is unused): an unbounded knapsack by dynamic programming."""
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, dtype=int)
    for room in range(1, capacity + 1):
        worth = best[room - 1::-1] + values[1:room + 1]
        last[room] = pick = int(np.argmax(worth)) + 1
        best[room] = worth[pick - 1]
        if best[room - 1] > best[room]:
            best[room], last[room] = best[room - 1], 0
    pattern, room = np.zeros(capacity + 1), capacity
    while room:
        if last[room]:
            pattern[last[room]] += 1
        room -= last[room] or 1
    return best[capacity], pattern


def solve_patterns(counts: np.ndarray, capacity: int) -> list[tuple[np.ndarray, float]]:
    """Patterns and how often, in fractions, to use each, so that about ``counts[c]`` pieces of ``c`` units fill
    the fewest sequences of ``capacity`` units.

    Column generation: the linear program over patterns starts from one pattern per length; its dual prices
    value the lengths, and a knapsack finds the pattern worth most, which enters until none is worth more
    than the sequence it takes."""
    present = np.flatnonzero(counts)
    # Slightly uneven needs keep the simplex steps from going in circles among equal solutions.
    need = counts[present] * (1 + 1e-4 * np.random.default_rng(7).random(len(present)))
    basis = np.diag((capacity // present).astype(float))
    fewest, idle = np.inf, 0
    while True:  # no pattern worth more than 1 + x proves the solution to be within x of the best
        prices = np.linalg.solve(basis.T, np.ones(len(present)))
        values = np.zeros(capacity + 1)
        values[present] = prices
        worth, pattern = best_pattern(values, capacity)
        uses = np.maximum(np.linalg.solve(basis, need), 0)
        idle = 0 if uses.sum() < fewest * (1 - LEAST_GAIN) else idle + 1
        fewest = fewest if idle else uses.sum()
        if worth <= 1 + LEAST_GAIN or idle > 2 * len(present):  # done, or steps no longer save anything
            break
        entering = np.linalg.solve(basis, pattern[present])
        ratios = np.where(entering > 1e-9, uses / np.maximum(entering, 1e-9), np.inf)
        basis[:, int(np.argmin(ratios))] = pattern[present]
    patterns = np.zeros((len(present), capacity + 1), dtype=np.int64)
    patterns[:, present] = np.rint(basis.T)
    return list(zip(patterns, uses.tolist()))


def cutting_patterns(counts: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often to use each, so that together they hold exactly ``counts[c]`` pieces of ``c``
    units in few sequences of ``capacity`` units.

    The uses that ``solve_patterns`` finds are rounded down. What this leaves of a large corpus, a small share, is
    solved again, until only a few pieces per length remain. These go first-fit by decreasing length."""
    plan, left, before = [], counts.astype(np.int64), np.inf
    while 0 < left.sum() < before / 2:
        before = left.sum()
        for pattern, uses in solve_patterns(left, capacity):
            held = pattern > 0
            times = min(int(uses + 1e-6), int((left[held] // pattern[held]).min()))
            if times > 0:
                plan.append((pattern, times))
                left = left - pattern * times
    rest: list[np.ndarray] = []
    room: list[int] = []
    for units in np.flatnonzero(left)[::-1]:
        for _ in range(left[units]):
            at = next((i for i, r in enumerate(room) if r >= units), len(room))
            if at == len(room):
                rest.append(np.zeros(capacity + 1, dtype=np.int64))
                room.append(capacity)
            rest[at][units] += 1
            room[at] -= int(units)
    same = Counter(tuple(p) for p in rest)
    return plan + [(np.array(p), n) for p, n in same.items()]


def tokenize_pieces(docs: DataFrame, sequence: int, folder: str | None, keep_ids: bool) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``), end each with ``END_ID`` and cut it every ``sequence`` tokens.
    A row per piece, with its ids (little-endian unsigned 32-bit) or only their checksum."""
    folder = tokenizer.tokenizer_dir(folder)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = tokenizer.load(folder)
        for batch in batches:
            out: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(tokenizer.encode(codec, text.as_py() or ""), np.uint32(END_ID)).astype("<u4")
                for start in range(0, len(ids), sequence):
                    piece = ids[start:start + sequence].tobytes()
                    out.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), len(ids),
                                piece if keep_ids else None))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*out), kinds)], names) if out else empty

    kinds = [pa.int64()] * 5 + [pa.binary()]
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"]
    empty = pa.RecordBatch.from_arrays([pa.array([], kind) for kind in kinds], names)
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        pieces, "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, ids binary")


def pack_documents(docs: DataFrame, sequence: int = 2048, tokenizer_folder: str | None = None,
                   keep_ids: bool = False) -> DataFrame:
    """Pack every token of ``docs`` (``doc_id``, ``text``) into sequences of at most ``sequence`` tokens.

    Returns a row per piece: ``doc_id``, ``start`` and ``length`` in its document's tokens, ``ids_crc32``,
    ``doc_tokens``, ``ids`` (with ``keep_ids``), ``sequence_id`` and ``offset``, the piece's place there.

    Documents longer than a sequence are cut every ``sequence`` tokens; only their last piece is packed with
    others. The histogram of piece lengths, of fixed size, goes to the driver, where column generation
    solves the cutting-stock problem. Pieces of one length are ranked, and each pattern takes the next
    ranks. NULL and empty texts count as the end id alone. Repeated rows are packed once each."""
    spark = docs.sparkSession
    capacity = sequence // STEP
    pieces = runtime.materialize(
        tokenize_pieces(docs, sequence, tokenizer_folder, keep_ids)
        .withColumn("units", F.ceil(F.col("length") / STEP).cast("int")), "pieces")
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for units, n in pieces.groupBy("units").count().collect():
        counts[units] = n

    runs, ranked, first = [], np.zeros(capacity + 1, dtype=np.int64), 0
    for pattern, times in cutting_patterns(counts, capacity):
        for units in map(int, np.flatnonzero(pattern)):
            each = int(pattern[units])
            runs.append((units, int(ranked[units]), int(ranked[units]) + each * times, each, first))
            ranked[units] += each * times
        first += times
    # At most a few patterns per length class, whatever the size of the corpus.
    plan = F.broadcast(spark.createDataFrame(
        runs, "plan_units int, from_rank bigint, to_rank bigint, each bigint, first_sequence bigint"))

    keyed = pieces.withColumn("__key", shuffle_key("doc_id", "start", "ids_crc32"))
    ranks = running_total(keyed, ["units"], bucket_of(F.col("__key"), int(counts.sum())),
                          ["__key", "doc_id", "start"], F.lit(1), "rank")
    placed = ranks.join(plan, (F.col("units") == F.col("plan_units")) & (F.col("rank") >= F.col("from_rank"))
                        & (F.col("rank") < F.col("to_rank"))).withColumn(
        "sequence_id", F.col("first_sequence") + F.floor((F.col("rank") - F.col("from_rank")) / F.col("each")))
    before = (Window.partitionBy("sequence_id").orderBy(F.desc("length"), "rank")
              .rowsBetween(Window.unboundedPreceding, -1))
    return placed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", *["ids"] * keep_ids, "sequence_id",
        F.coalesce(F.sum("length").over(before), F.lit(0)).cast("bigint").alias("offset"))


def pack_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, as a table of pieces."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"))
