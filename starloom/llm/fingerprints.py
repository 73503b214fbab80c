"""Fingerprint texts by their sentences and lines, and measure how alike two versions are from the fingerprints' difference."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom import runtime

#: Cells of the published fingerprint in each of its three parts, and the least number of those that are compared.
WIDTH = 8
#: Steps of peeling, each in one part of the cells, before a larger sketch is tried.
STEPS = 6
_CHECK = (1 << 24) - 1
#: What stands between two passages: line breaks, or the white space after a sentence. CJK sentences have none.
BREAK = r"\n+|(?<=[.!?])\s+|(?<=[。！？])"


def digests(text: Column) -> Column:
    """Distinct 64-bit digests of a text's passages: 40 bits of hash, then 24 bits that check them.

    A passage ends with its sentence or line, so a change inside a long line leaves the line's other sentences
    as they were. Spaces around a passage do not count."""
    key = lambda p: F.shiftrightunsigned(F.xxhash64(F.trim(p)), 24)
    marked = lambda k: F.shiftleft(k, 24).bitwiseOR(F.xxhash64(k).bitwiseAND(F.lit(_CHECK)))
    passages = F.filter(F.split(text, BREAK), lambda p: F.trim(p) != "")
    return F.array_distinct(F.transform(F.transform(passages, key), marked))


def cell_of(key: Column, part: int, width: Column, salt: Column) -> Column:
    """The cell of ``key`` in one of the three parts of a sketch, which have ``width`` cells each."""
    return F.pmod(F.xxhash64(key, salt + part), width) + width * part


def fingerprint(keys: Column) -> Column:
    """A small sketch of fixed size as hexadecimal digits: each cell is the XOR of the digests that fall into it."""
    width, salt = F.lit(WIDTH).cast("bigint"), F.lit(0)
    cell = lambda at: F.aggregate(
        F.filter(keys, lambda k: cell_of(k, at // WIDTH, width, salt) == at), F.lit(0).cast("bigint"), lambda x, k: x.bitwiseXOR(k))
    return F.concat(*[F.lpad(F.hex(cell(at)), 16, "0") for at in range(3 * WIDTH)])


def _peel(cells: DataFrame, part: int) -> DataFrame:
    """Take the digests that stand alone in a cell of ``part`` out of their other cells, and count them in cell -1.

    Every digest has one cell in each part, so none is taken out twice."""
    key, width, salt = F.col("key"), F.col("width"), F.col("salt")
    alone = ((F.xxhash64(F.shiftrightunsigned(key, 24)).bitwiseAND(F.lit(_CHECK)) == key.bitwiseAND(F.lit(_CHECK)))
             & (F.col("cell") == cell_of(key, part, width, salt)))
    row = lambda cell, value, found: F.struct(cell.alias("cell"), value.alias("key"), found.alias("found"))
    number = lambda x: F.lit(x).cast("bigint")
    moved = F.array(row(number(-1), number(0), number(1)),
                    *[row(cell_of(key, other, width, salt), key, number(0)) for other in range(3) if other != part])
    left = F.explode(F.when(alone, moved).otherwise(F.array(row(F.col("cell"), key, F.col("found"))))).alias("to")
    return (cells.select("row", "pair", "width", "salt", left).groupBy("row", "pair", "width", "salt", "to.cell")
            .agg(F.bit_xor("to.key").alias("key"), F.sum("to.found").alias("found")).where("key <> 0 or cell < 0"))


def count_differing(pairs: DataFrame) -> DataFrame:
    """``row``, ``pair`` and ``differing``: how many digests only one of the sets ``a`` and ``b`` of ``pairs`` holds.

    Both sets are entered into sketches of equal size. Subtracting these cancels what they share, and peeling recovers
    the rest one by one. Where digests stay stuck, a larger sketch is tried, until none does. All cells of a row lie in
    one partition, so after the first shuffle no step moves data, and the work grows in proportion to the digests."""
    spark, solved, salt = pairs.sparkSession, None, 0
    while True:
        width = F.greatest(F.lit(WIDTH), F.size("a") + F.size("b")).cast("bigint") * F.lit(2 ** salt)
        keys = pairs.repartition("row").select("row", "pair", width.alias("width"), F.lit(3 * salt).alias("salt"), F.explode(F.concat("a", "b")).alias("key"))
        places = F.explode(F.array(*[cell_of(F.col("key"), part, F.col("width"), F.col("salt")) for part in range(3)]))
        cells = (keys.withColumn("cell", places).groupBy("row", "pair", "width", "salt", "cell")
                 .agg(F.bit_xor("key").alias("key")).where("key <> 0").withColumn("found", F.lit(0).cast("bigint")))
        for step in range(STEPS):
            cells = _peel(cells, step % 3)
        counted = runtime.materialize(cells.groupBy("row", "pair").agg(F.sum("found").alias("differing"), (F.max("cell") >= 0).alias("stuck")), "differing")
        found = counted.where("not stuck").drop("stuck")
        solved = found if solved is None else solved.unionByName(found)
        stuck = counted.where("stuck").select("row", "pair")
        if not stuck.limit(1).count():
            return solved
        pairs, salt = pairs.join(stuck, ["row", "pair"], "left_semi"), salt + 1


def in_blocks(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with their order (``id``, ``hash``) and the ``block`` of neighbours they fall in.

    There are as many blocks as shuffle partitions, cut so that each holds about as many rows, however the ids
    are spread. Rows without an id come first; those that share an id are told apart by their texts' hashes."""
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("bigint"), "text").withColumns(
        {"id": F.coalesce("doc_id", F.lit(-(1 << 63)).cast("bigint")), "hash": F.xxhash64("text")})
    ranges = rows.select("id", "hash").repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "id", "hash")
    # One row per partition.
    starts = ranges.groupBy(F.spark_partition_id()).agg(F.min(F.struct("id", "hash")).alias("start")).select("start.*").collect()
    pairs = F.array(*[F.struct(F.lit(i).cast("bigint").alias("id"), F.lit(h).cast("bigint").alias("hash")) for i, h in sorted(starts)])
    reached = lambda s: (F.col("id") > s["id"]) | ((F.col("id") == s["id"]) & (F.col("hash") >= s["hash"]))
    return rows.withColumn("block", F.size(F.filter(pairs, reached)) if starts else F.lit(0))


def with_next(docs: DataFrame) -> DataFrame:
    """Add ``next``: the text of the following document by ``doc_id``; the first one's after the last.

    Each block's first row also goes to the block before it, so every text moves once and no task orders more
    than a block."""
    rows = in_blocks(docs)
    order = Window.orderBy("block")
    heads = rows.groupBy("block").agg(F.min(F.struct("id", "hash")).alias("head")).select(
        F.col("block").alias("own"), F.col("head.id").alias("first_id"), F.col("head.hash").alias("first_hash"),
        F.coalesce(F.lag("block").over(order), F.max("block").over(Window.partitionBy())).alias("before"))
    # One row per block.
    guests = rows.join(F.broadcast(heads), F.expr("block = own and id = first_id and hash = first_hash")).select(
        "doc_id", "text", "id", "hash", F.col("before").alias("block"), F.lit(True).alias("guest")).dropDuplicates(["block"])
    within = Window.partitionBy("block").orderBy("guest", "id", "hash")
    return (rows.withColumn("guest", F.lit(False)).unionByName(guests)
            .withColumn("next", F.lead("text").over(within)).where("not guest").select("doc_id", "text", "next"))


def fingerprint_edits(versions: DataFrame) -> DataFrame:
    """Fingerprint each row's ``text``, its ``edited`` version and the ``next`` text, and compare them.

    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited``, ``near_next``,
    ``passages`` and ``edited_passages``. The last two are the digests that the fingerprints sum up. Likeness is the share
    of common digests among all digests of two texts, from 0 to 1, and 1 if neither has any. Equal texts have equal
    fingerprints and a likeness of 1. NULL texts count as empty. Repeated rows get a result each."""
    text = lambda name: F.coalesce(F.col(name), F.lit(""))
    hashed = runtime.materialize(versions.select(
        "doc_id", F.length(text("text")).cast("bigint").alias("n_chars"), F.sha2(text("edited"), 256).alias("edited_sha256"),
        digests(text("text")).alias("a"), digests(text("edited")).alias("b"), digests(text("next")).alias("c")), "digests")
    rows = hashed.withColumn("row", F.monotonically_increasing_id())
    pair = lambda number, other: F.struct(F.lit(number).alias("pair"), F.col("a"), F.col(other).alias("b"))
    differing = count_differing(rows.select("row", F.explode(F.array(pair(0, "b"), pair(1, "c"))).alias("of")).select("row", "of.*"))
    of = lambda number: F.coalesce(F.max(F.when(F.col("pair") == number, F.col("differing"))), F.lit(0))
    both = differing.groupBy("row").agg(of(0).alias("from_edited"), of(1).alias("from_next"))

    def likeness(other: str, differ: str) -> Column:
        total, d = F.size("a") + F.size(other), F.coalesce(differ, F.lit(0))
        return F.when(total == 0, F.lit(1.0)).otherwise((total - d) / (total + d))

    return rows.join(both, "row", "left").select(
        "doc_id", "n_chars", "edited_sha256", fingerprint(F.col("a")).alias("fingerprint"),
        fingerprint(F.col("b")).alias("edited_fingerprint"), likeness("b", "from_edited").alias("near_edited"),
        likeness("c", "from_next").alias("near_next"), F.col("a").alias("passages"), F.col("b").alias("edited_passages"))
