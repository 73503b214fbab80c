"""Group the spelling variants of a corpus's words: words one letter apart, led by the commonest form."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom import runtime

#: Words with fewer letters, or found less often in the whole corpus, are left out.
LETTERS, OCCURRENCES = 5, 3
#: A variant's leading form is at least so many times as common as the variant.
LEAD = 2
#: Distinct words that a task counts before it hands on its sums.
HELD = 150_000
#: Two words one letter apart agree in all but one of so many parts.
PARTS = 3
#: Words of a block that one task compares with as many others, and the least number of words multiplied at a time.
BLOCK, FRAME = 2048, 256
#: Letters share this many columns of the count matrices.
COLUMNS = 32

#: A-Z in lower case, a-z and U+00C0 to U+00FF as they are, everything else a space; one byte per character.
_FOLDED = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))


def words_of(text: str) -> list[bytes]:
    """The runs of Latin letters in ``text``, A-Z lower-cased, in Latin-1."""
    return text.encode("latin-1", "replace").translate(_FOLDED).split()


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``: how often each word occurs in the texts of ``docs``. Short and rare words are left out."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def handed_on() -> pa.RecordBatch:
            found = [(w.decode("latin-1"), n) for w, n in total.items() if len(w) >= LETTERS]
            total.clear()
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in found], pa.string()), pa.array([n for _, n in found], pa.int64())], ["word", "n"])

        total: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                total.update(words_of(text.as_py() or ""))
                if len(total) > HELD:
                    yield handed_on()
        yield handed_on()

    return (docs.select("text").mapInArrow(sums, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= OCCURRENCES))


def _blocks(words: DataFrame) -> DataFrame:
    """Each word in the blocks where its neighbours are: words of equal or adjacent length that agree outside one part.

    For a length ``base``, part ``p`` lies between the places ``base * p / PARTS`` and ``base * (p + 1) / PARTS``. Words of
    that length leave out the part; words with a letter more leave out a letter more. Blocks of one word fall away, and
    large ones are cut into tiles of bounded size."""
    size = F.length("word")

    def place(longer: bool, part: int) -> Column:
        base = size - int(longer)
        start, end = F.floor(base * part / PARTS).cast("int"), F.floor(base * (part + 1) / PARTS).cast("int") + int(longer)
        rest = F.concat(F.substring("word", F.lit(1), start), F.substring("word", end + 1, size))
        return F.struct(F.xxhash64(base, F.lit(part), rest).alias("block"), F.lit(part).alias("part"), F.lit(longer).alias("longer"))

    places = F.array(*[place(longer, part) for longer in (False, True) for part in range(PARTS)])
    placed = words.select("word", "n", F.explode(places).alias("at")).select("word", "n", "at.*")
    # A block needs a word of its own length: two longer words are compared among their equals.
    sizes = placed.groupBy("block").agg(F.count(F.lit(1)).alias("members"), F.min("longer").alias("none")).where("members > 1 and not none")
    cuts = F.ceil(F.col("members") / BLOCK)
    return (placed.join(sizes.drop("none").hint("merge"), "block").withColumn("own", F.pmod(F.xxhash64("word"), cuts))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), cuts - 1)))
            .select(F.xxhash64("block", F.least("own", "other"), F.greatest("own", "other")).alias("tile"),
                    "word", "n", "part", "longer", "own", (F.col("own") == F.col("other")).alias("alone")))


def edit_place(a: str, b: str) -> int:
    """Where ``b`` has a letter that ``a`` has not, or another one, if that is all they differ in; else -1."""
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return at if a[at + (len(a) == len(b)):] == b[at + 1:] else -1


def _counts(words: list[str]) -> np.ndarray:
    """A row of letter counts per word."""
    letters = np.frombuffer("".join(words).encode("latin-1"), np.uint8) % COLUMNS
    owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
    return np.bincount(owner * COLUMNS + letters, minlength=len(words) * COLUMNS).reshape(-1, COLUMNS).astype(float)


def _near(tile: np.ndarray, words: list[str], n: list[int], part: np.ndarray, longer: np.ndarray, own: np.ndarray,
          alone: np.ndarray) -> Iterator[tuple[str, int, int, str]]:
    """The words with neighbours in whole tiles: how many, and the occurrences and spelling of the commonest.

    The product of the letter counts gives all squared distances at once. Only pairs of at most two can be one letter
    apart; these are spelled out. Each pair counts in the part where it differs, so no other block counts it again."""
    counts = _counts(words)
    short = np.flatnonzero(~longer)
    squares = (counts ** 2).sum(axis=1)
    apart = squares[short, None] + squares - 2 * counts[short] @ counts.T
    order = np.arange(len(words))
    wanted = ((apart <= 2) & (tile[short, None] == tile) & (longer | (order > short[:, None]))
              & (alone[short, None] | (own[short, None] != own)))
    found: dict[int, list] = {}
    for i, j in zip(*(x.tolist() for x in np.nonzero(wanted))):
        i = int(short[i])
        a, b = words[i], words[j]
        at = edit_place(a, b)
        # Adding a letter at a border between parts counts in the earlier one.
        place = at - (len(b) > len(a) and at > 0)
        if at >= 0 and len(a) * part[i] // PARTS <= place < len(a) * (part[i] + 1) // PARTS:
            for x, y in ((i, j), (j, i)):
                best = found.setdefault(x, [0, 0, ""])
                best[0] += 1
                if (-n[y], words[y]) < (-best[1], best[2]):
                    best[1:] = n[y], words[y]
    for i, (near, most, form) in found.items():
        yield words[i], near, most, form


def neighbours(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and ``best`` (``less``: minus its occurrences, ``form``) for all words of ``words`` (``word``,
    ``n``) with others one letter apart."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(rows: pa.Table) -> pa.RecordBatch:
            column = lambda name: rows.column(name).to_numpy()
            near = list(_near(column("tile"), rows.column("word").to_pylist(), rows.column("n").to_pylist(), column("part"),
                              column("longer"), column("own"), column("alone")))
            return pa.RecordBatch.from_arrays(
                [pa.array(x, kind) for x, kind in zip(zip(*near) if near else [[]] * 4, kinds)], ["word", "n_near", "most", "form"])

        kinds = [pa.string(), pa.int64(), pa.int64(), pa.string()]
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch] if rest is None else [*rest.to_batches(), batch])
            tile = rows.column("tile").to_numpy()
            starts = np.append(0, np.flatnonzero(tile[1:] != tile[:-1]) + 1)
            first = 0
            for start in starts[1:].tolist():
                if start - first >= FRAME:
                    yield found(rows.slice(first, start - first))
                    first = start
            rest = rows.slice(first)
        if rest is not None and rest.num_rows:
            yield found(rest)

    tiles = _blocks(words).repartition("tile").sortWithinPartitions("tile")
    near = tiles.mapInArrow(compare, "word string, n_near bigint, most bigint, form string")
    return near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("most")).alias("less"), "form")).alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where the chain of forms that starts at ``word`` ends. Every round doubles the steps taken;
    forms grow commoner along a chain, so there are no circles and few rounds."""
    reached = runtime.materialize(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("open")), "roots")
    while reached.where("open").limit(1).count():
        further = reached.select(F.col("word").alias("__from"), F.col("root").alias("__to"))
        reached = runtime.materialize(reached.join(further.hint("merge"), F.col("root") == F.col("__from"), "left").select(
            "word", F.coalesce("__to", "root").alias("root"), F.col("__to").isNotNull().alias("open")), "roots")
    return reached.select("word", "root")


def group_spellings(docs: DataFrame) -> DataFrame:
    """The words of all texts of ``docs`` (``text``) and the commoner words that they may be variants of.

    Words are runs of Latin letters, A-Z lower-cased, of at least five letters and three occurrences. Returns a row per
    word: ``word``, ``form`` (the commonest word one letter apart, if at least twice as common; ties go to the first in
    code-point order), ``root`` (where following the forms ends; the word itself without one), ``n`` (occurrences),
    ``n_near`` (words one letter apart) and ``form_n``. NULL and empty texts have no words; repeated rows count each
    time; without texts the result is empty.

    All pairs of words one letter apart are found. Such words have nearly equal letter counts, so products of count
    matrices find them, within blocks of words that agree in all but one part. Joins are sort-merge joins: the tables grow
    with the vocabulary, and Spark takes the blocks for much smaller than they are and would broadcast them."""
    words = runtime.materialize(count_words(docs), "words")
    near = neighbours(words)
    leads = -F.col("best.less") >= LEAD * F.col("n")
    variants = runtime.materialize(words.join(near.hint("merge"), "word", "left").select(
        "word", F.when(leads, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(leads, -F.col("best.less")).alias("form_n")), "variants")
    roots = _roots(variants.where("form is not null"))
    return variants.join(roots.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
