"""Find near-duplicate documents by MinHash signatures and verify them on their full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom import runtime
from starloom.llm.components import connected_components, smallest_reachable

#: Bands times rows of each: pairs at a similarity of 0.8 share a band with a chance of 0.998, at 0.85 of 0.9999.
BANDS, BAND_ROWS = 20, 6
#: How far the signatures' estimate may lie below the threshold before a pair is given up: four standard deviations.
MARGIN = 0.14
#: Members of a bucket that one task puts in order, or compares with as many others.
PART = 1_000
#: Shingles in so many columns of a tile are counted at once.
_COLUMNS = 4096
_DRAWN = np.random.default_rng(20_240_601).integers(0, 1 << 63, (2, BANDS * BAND_ROWS), dtype=np.uint64)
#: The hash functions x -> a * x + b (mod 2^64), a odd.
FACTORS, SUMMANDS = _DRAWN[0] << np.uint64(1) | np.uint64(1), _DRAWN[1]
_MIX = np.uint64(0x9E3779B97F4A7C15)
_ROWS_AT_ONCE = 2048


def shingles(text: bytes, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``words`` words, A-Z lower-cased. Words end at ASCII
    white space. A shorter text is one shingle; one without words has none."""
    from xxhash import xxh3_64_intdigest

    found = text.lower().split()
    if len(found) < words:
        return np.array([xxh3_64_intdigest(b" ".join(found), 1)][:len(found)], dtype=np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))
    last = len(found) - words + 1
    out = hashes[:last].copy()
    for i in range(1, words):
        out ^= out >> np.uint64(29)
        out = out * _MIX + hashes[i:i + last]
    out ^= out >> np.uint64(32)
    return np.unique(out * _MIX)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The least value that each hash function takes over the set."""
    least = np.full(len(FACTORS), np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(hashes), _ROWS_AT_ONCE):
        part = hashes[at:at + _ROWS_AT_ONCE, None] * FACTORS
        part += SUMMANDS
        np.minimum(least, part.min(axis=0), out=least)
    return least


def _bytes_of(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary").alias("text"))


def sketch_documents(docs: DataFrame, words: int) -> DataFrame:
    """Per document: number of shingles, a digest of the whole set, one byte of each minimum and a
    hash per band (both NULL for an empty set)."""
    powers = _MIX ** np.arange(1, BAND_ROWS + 1, dtype=np.uint64)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_128_digest

        for batch in batches:
            counts, contents, signatures, bands = [], [], [], []
            for text in batch.column(1):
                found = shingles(text.as_py() or b"", words)
                counts.append(len(found))
                contents.append(xxh3_128_digest(found.tobytes()))
                if len(found):
                    least = signature(found)
                    signatures.append((least >> np.uint64(24)).astype(np.uint8).tobytes())
                    bands.append((least.reshape(BANDS, BAND_ROWS) * powers).sum(axis=1, dtype=np.uint64).view(np.int64))
                else:
                    signatures.append(None)
                    bands.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(contents, pa.binary()),
                 pa.array(signatures, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "content", "signature", "bands"])

    return _bytes_of(docs).mapInArrow(
        sketch, "doc_id bigint, n_shingles bigint, content binary, signature binary, bands array<bigint>")


def agreement(a: pd.Series, b: pd.Series) -> pd.Series:
    """Share of equal minima in two signatures: an estimate of the sets' similarity, never much below it."""
    if a.empty:
        return pd.Series([], dtype=float)
    left, right = (np.frombuffer(b"".join(x), np.uint8).reshape(len(a), -1) for x in (a, b))
    return pd.Series((left == right).mean(axis=1))


def common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every two of the sets; the diagonal has no meaning."""
    sizes = [len(s) for s in sets]
    column = np.unique(np.concatenate(sets), return_inverse=True)[1]
    row = np.repeat(np.arange(len(sizes)), sizes)
    often = np.bincount(column) > 1
    place = np.cumsum(often) - 1
    row, column = row[often[column]], place[column[often[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.int64)
    for at in range(0, int(often.sum()), _COLUMNS):
        first, last = np.searchsorted(column, (at, at + _COLUMNS))
        held = np.zeros((len(sizes), _COLUMNS), dtype=np.float32)
        held[row[first:last], column[first:last] - at] = 1
        common += (held @ held.T).astype(np.int64)
    return common


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
    """The rows of each tile, from batches sorted by ``tile``."""
    rest = None
    for batch in batches:
        rows = batch.to_pandas()
        rows = rows if rest is None else pd.concat([rest, rows], ignore_index=True)
        tile = rows["tile"].to_numpy()
        starts = [0, *(np.flatnonzero(tile[1:] != tile[:-1]) + 1)]
        for start, end in zip(starts, starts[1:]):
            yield rows.iloc[start:end]
        rest = rows.iloc[starts[-1]:]
    if rest is not None and len(rest):
        yield rest


def _by_tile(rows: DataFrame) -> DataFrame:
    return rows.repartition("tile").sortWithinPartitions("tile")


def _once(rows: DataFrame, group: str) -> DataFrame:
    """The groups of two rows and more, with their size ``n`` and smallest id ``hub``. Of groups that hold the
    same documents one is left."""
    held = rows.groupBy(group).agg(F.bit_xor(F.xxhash64("doc_id")).alias("mark"), F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("hub"))
    return rows.join(held.where("n > 1").groupBy("mark", "n", "hub").agg(F.min(group).alias(group)).drop("mark"), group)


def _first_pairs(members: DataFrame) -> DataFrame:
    """Each bucket member with the bucket's smallest id, and with its neighbour in an order that differs from
    bucket to bucket: pairs in proportion to the members, which join nearly all that belongs together."""
    place = F.xxhash64("bucket", "doc_id")
    part = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("n") / PART)).alias("part")
    neighbour = F.lag("doc_id").over(Window.partitionBy("bucket", "part").orderBy("place", "doc_id"))
    chained = members.select("bucket", "doc_id", part, place.alias("place")).select("doc_id", neighbour.alias("other"))
    pairs = members.select("doc_id", F.col("hub").alias("other")).union(chained).where("doc_id <> other")
    return pairs.select(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b")).distinct()


def _first_links(members: DataFrame, signatures: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Confirmed links of documents to the smaller one that their signature is closest to, among the first pairs."""
    estimate = F.pandas_udf(agreement, "double")
    side = lambda name, key: signatures.select(F.col("doc_id").alias(key), F.col("signature").alias(name))
    closest = (
        _first_pairs(members).join(side("sa", "a"), "a").join(side("sb", "b"), "b")
        .select("a", "b", estimate("sa", "sb").alias("estimate")).where(F.col("estimate") >= percent / 100 - MARGIN)
        .groupBy("b").agg(F.max_by("a", F.struct("estimate", "a")).alias("a")))

    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(a, b):
            x, y = shingles(x, words), shingles(y, words)
            common = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * common >= percent * (len(x) + len(y) - common))
        return pd.Series(out, dtype=bool)

    text = lambda name, key: _bytes_of(docs).select(F.col("doc_id").alias(key), F.col("text").alias(name))
    pairs = runtime.materialize(closest, "closest").join(text("ta", "a"), "a").join(text("tb", "b"), "b")
    return runtime.materialize(pairs.where(F.pandas_udf(similar, "boolean")("ta", "tb")).select("a", "b"), "links")


def _mixed_tiles(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Tiles that bring together every two members of a bucket that lie in different components: all members
    outside the bucket's largest component (``stray``) with all members, in blocks of bounded size."""
    named = members.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "bucket", "n", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    largest = (named.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("size"))
               .groupBy("bucket").agg(F.max_by("component", F.struct("size", "component")).alias("main"),
                                      F.max("size").alias("most"), F.count(F.lit(1)).alias("components"))
               .where("components > 1").drop("components"))
    blocks = lambda count: F.ceil(count / PART)
    block = lambda count: F.pmod(F.xxhash64("doc_id"), blocks(count))
    strays, everyone = F.col("n") - F.col("most"), F.col("n")
    mixed = named.join(largest, "bucket")
    tiles = lambda rows, stray, i, j: rows.select(
        "bucket", "doc_id", "component", F.lit(stray).alias("stray"), i.alias("i"), j.alias("j"))
    each = lambda count: F.explode(F.sequence(F.lit(0).cast("bigint"), blocks(count) - 1))
    return (tiles(mixed.where("component <> main"), True, block(strays), each(everyone))
            .union(tiles(mixed, False, each(strays), block(everyone)))
            .select(F.xxhash64("bucket", "i", "j").alias("tile"), "doc_id", "component", "stray"))


def _crossing_links(tiles: DataFrame, signatures: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Confirmed links between documents of a tile that lie in different components, enough of them to join all
    that is linked. Signatures tell first which documents of a tile need their texts compared."""
    least = percent / 100 - MARGIN

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _tiles(batches):
            stray = rows["stray"].to_numpy()
            x, y = rows[stray], rows[~stray]
            if x.empty or y.empty:
                continue
            a, b = (np.frombuffer(b"".join(r["signature"]), np.uint8).reshape(len(r), -1).T for r in (x, y))
            equal = np.zeros((len(x), len(y)), dtype=np.uint8)
            for one, other in zip(a, b):
                equal += one[:, None] == other
            near = (equal >= least * len(a)) & (x["component"].to_numpy()[:, None] != y["component"].to_numpy())
            found = pd.concat([x[near.any(axis=1)], y[near.any(axis=0)]])
            yield pa.RecordBatch.from_pandas(found[["tile", "doc_id", "component"]], preserve_index=False)

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _tiles(batches):
            sets = [shingles(text or b"", words) for text in rows["text"]]
            sizes, ids = np.array([len(s) for s in sets]), rows["doc_id"].to_numpy()
            common = common_shingles(sets)
            first = smallest_reachable(100 * common >= percent * (sizes[:, None] + sizes - common))
            found = first != np.arange(len(first))
            yield pa.RecordBatch.from_arrays([pa.array(ids[found]), pa.array(ids[first[found]])], ["a", "b"])

    near = _by_tile(tiles.join(signatures, "doc_id").select("tile", "doc_id", "component", "stray", "signature"))
    near = runtime.materialize(near.mapInArrow(suspects, "tile bigint, doc_id bigint, component bigint").distinct(), "suspects")
    texts = _by_tile(_once(near, "tile").select("tile", "doc_id").join(_bytes_of(docs), "doc_id"))
    return runtime.materialize(texts.mapInArrow(links, "a bigint, b bigint").distinct(), "links")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents (``doc_id``, ``text``) whose shingle sets have a Jaccard similarity of at least
    ``percent`` / 100, directly or through others.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (smallest id of the group) and ``kept`` (true for
    the document of that id). Documents without words stay alone. Rows that repeat an id get one result
    each. Rows without an id have no component and are kept.

    Documents with equal sets count as one. The others meet in the buckets of their signature's bands. A link
    to the closest of a few others joins most of each bucket without comparing all pairs. Then all members that
    this left in different components are compared too, in tiles of bounded size that return links in
    proportion to their rows, so no link between components is missed. Every link is confirmed on the full sets."""
    sketches = runtime.materialize(sketch_documents(docs, words), "sketches")
    same = (sketches.where("n_shingles > 0 and doc_id is not null")
            .groupBy("content").agg(F.min("doc_id").alias("first")))
    firsts = runtime.materialize(
        same.select(F.col("first").alias("doc_id")).join(sketches.select("doc_id", "signature", "bands"), "doc_id")
        .where("bands is not null").dropDuplicates(["doc_id"]), "firsts")
    signatures = firsts.select("doc_id", "signature")
    members = firsts.select("doc_id", F.posexplode("bands").alias("band", "hash")).select(
        F.xxhash64("band", "hash").alias("bucket"), "doc_id")
    members = runtime.materialize(_once(members, "bucket"), "buckets")

    links = _first_links(members, signatures, docs, words, percent)
    tiles = _mixed_tiles(members, connected_components(links, "a", "b"))
    groups = connected_components(links.union(_crossing_links(tiles, signatures, docs, words, percent)), "a", "b")

    component = F.coalesce("component", "first", "doc_id")
    return (sketches.select("doc_id", "n_shingles", "content").join(same, "content", "left")
            .join(groups, F.col("first") == F.col("node"), "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, component).otherwise(F.col("doc_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def near_duplicate_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), words=3, percent=85)
