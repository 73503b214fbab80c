"""Align the tokens that two tokenizers cut the same texts into."""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import runtime
from starloom.llm import tokenizer

#: Id pairs that are sent to every executor; with more of them, links and pairs are joined by shuffling.
SENT_PAIRS = 2_000_000
#: An id pair as one number: the first tokenizer's id, then so many bits for the second's.
B_BITS = 32
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


@lru_cache(maxsize=2)
def load(folder: str):
    """Both tokenizers and the bytes of every token: ``(encode_a, a_sizes, encode_b, b_bytes, b_sizes)``."""
    import sentencepiece

    codec = tokenizer.load(folder)
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    a_sizes = np.array([len(codec.decode_single_token_bytes(i)) for i in range(codec.n_vocab)])
    b_bytes = []
    for i in range(pieces.get_piece_size()):
        piece = pieces.id_to_piece(i)
        byte = _BYTE_PIECE.fullmatch(piece)
        b_bytes.append(bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode())
    return (lambda text: tokenizer.encode_plain(codec, text)), a_sizes, pieces.encode, b_bytes, np.array([len(b) for b in b_bytes])


@lru_cache(maxsize=2)
def _numerals(count: int) -> np.ndarray:
    """The decimal numbers below ``count``, followed by a comma, a bar, a semicolon or nothing."""
    return np.array([b"%d%s" % (i, end) for end in (b",", b"|", b";", b"") for i in range(count)], dtype=object)


def coalesce_intervals(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The group of each interval. Groups are the pieces that all intervals together leave connected: in order of the
    starts, a new group begins where a start reaches the greatest end so far."""
    order = np.lexsort((ends, starts))
    reached = np.maximum.accumulate(ends[order])
    group = np.zeros(len(starts), dtype=np.int64)
    group[order[1:]] = np.cumsum(starts[order[1:]] >= reached[:-1])
    return group


def overlapping(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of an A and a B token that share a byte, for tokens that cover a text without gaps."""
    first = np.searchsorted(b_ends, np.append(0, a_ends[:-1]), "right")
    last = np.searchsorted(b_ends, a_ends, "left")
    each = last - first + 1
    a = np.repeat(np.arange(len(a_ends)), each)
    return a, np.arange(len(a)) - np.repeat(np.cumsum(each) - each, each) + first[a]


def align(a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray, vocabulary: int):
    """Number of groups, their written form, and the linked pairs of token places. ``a`` and ``b`` are a text's ids."""
    group = coalesce_intervals(np.concatenate([[0], a_ends[:-1], [0], b_ends[:-1]]), np.concatenate([a_ends, b_ends]))
    side = np.repeat([0, 1], [len(a), len(b)])
    order = np.argsort(2 * group + side, kind="stable")
    part = (2 * group + side)[order]
    closing = np.append(part[1:] != part[:-1], True)
    end = np.where(closing, 1 + side[order], 0)
    end[-1] = 3
    written = b"".join(_numerals(vocabulary)[end * vocabulary + np.concatenate([a, b])[order]].tolist())
    x, y = overlapping(a_ends, b_ends)
    together = a_ends[x] == b_ends[y]
    return int(group.max()) + 1, written, x[together], y[together]


def align_documents(docs: DataFrame, folder: str) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, token, group and link counts, ``groups_sha256`` and ``pairs`` (``pair``, ``times``)."""
    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_a, a_sizes, encode_b, b_bytes, b_sizes = load(folder)
        vocabulary = max(len(a_sizes), len(b_sizes))
        for batch in batches:
            rows, pairs, times = [], [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                whole = f" {text}".encode("utf-8", "surrogatepass")
                b = encode_b(text) if text else []
                if not text or b"".join([b_bytes[i] for i in b]) != whole:
                    rows.append((0, 0, 0, 0, ""))
                    pairs.append([])
                    times.append([])
                    continue
                a, b = encode_a(" " + text).astype(np.int64), np.array(b, dtype=np.int64)
                groups, written, x, y = align(a, b, np.cumsum(a_sizes[a]), np.cumsum(b_sizes[b]), vocabulary)
                pair, n = np.unique((a[x] << B_BITS) | b[y], return_counts=True)
                rows.append((len(a), len(b), groups, len(x), hashlib.sha256(written).hexdigest()))
                pairs.append(pair)
                times.append(n)
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *[pa.array(x, kind) for x, kind in zip(zip(*rows), [pa.int64()] * 4 + [pa.string()])],
                     pa.array(pairs, pa.list_(pa.int64())), pa.array(times, pa.list_(pa.int64()))], names)

    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"]
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        aligned, "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
                 "pairs array<bigint>, times array<bigint>")


def count_pairs(links: DataFrame) -> DataFrame:
    """``pair``, ``count`` (links that hold it) and ``best``: whether no other pair with its B id has a higher count."""
    counts = runtime.materialize(links.groupBy("pair").agg(F.sum("times").alias("count")), "pairs")
    b_id = F.col("pair").bitwiseAND(F.lit((1 << B_BITS) - 1))
    highest = counts.groupBy(b_id.alias("b")).agg(F.max("count").alias("highest"))
    return runtime.materialize(counts.join(highest, b_id == F.col("b")).select("pair", "count", (F.col("count") == F.col("highest")).alias("best")), "pairs")


def align_tokenizers(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Cut each text of ``docs`` (``doc_id``, ``text``) by two tokenizers, A and B, and align the tokens by their bytes.

    A is the byte-level vocabulary, B the word-piece one, which puts a space before a text; A gets the text with that
    space. Tokens of both that overlap, directly or through others, form a group; a link is a pair of an A and a B
    token that end together. Returns per row ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links whose
    pair of ids is the commonest for its B id in the whole corpus, ties included), ``count_sum`` (over the links, how
    often the corpus links their ids) and ``groups_sha256`` (of the groups' ids, ``a1,a2|b1;a3|b2,b3``).

    NULL and empty texts, and those that B doesn't give back byte for byte, have no tokens: zeros and an empty digest.
    Repeated rows get a result each and count each time."""
    aligned = runtime.materialize(align_documents(docs, tokenizer.tokenizer_dir(tokenizer_folder)), "aligned")
    told = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    numbered = aligned.withColumn("row", F.monotonically_increasing_id())
    linked = numbered.select(F.explode(F.arrays_zip("pairs", "times")).alias("link"), "row", *told).select(
        "row", *told, F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    known = count_pairs(linked.select("pair", "times"))
    known = F.broadcast(known) if known.count() <= SENT_PAIRS else known
    sums = linked.join(known, "pair").groupBy("row", *told).agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    without = aligned.where("n_links = 0").select(*told, F.lit(0).cast("bigint").alias("n_best"), F.lit(0).cast("bigint").alias("count_sum"))
    return sums.drop("row").unionByName(without).select(*told[:-1], "n_best", "count_sum", "groups_sha256")


def align_tokenizers_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document cut by both tokenizers and aligned."""
    return align_tokenizers(spark.read.parquet(f"{root}/documents.parquet"))
