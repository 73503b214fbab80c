"""Spelling variants on small invented words, compared with brute force."""

import random
import re
from collections import Counter

from starloom import runtime
from starloom.llm import spelling
from starloom.llm.spelling import group_spellings
from tests.llm.made_texts import ODD, docs_of


def one_letter_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(texts):
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if one_letter_apart(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 2 * counts[w]:
            form[w] = best

    def root(w):
        while w in form:
            w = form[w]
        return w

    return sorted((w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items())


def found(docs):
    return sorted(tuple(r) for r in group_spellings(docs).collect())


def made_words(draw, letters, count):
    words = ["".join(draw.choice(letters) for _ in range(draw.randint(5, 9))) for _ in range(count)]
    return [" ".join([w] * draw.choice((1, 3, 4, 9, 20))) for w in words]


def test_variants_equal_brute_force(spark):
    draw = random.Random(1)
    texts = made_words(draw, "aBé", 700) + ["Colour colour colour color! color-color; color color color"] + ODD
    expected = brute_force(texts)
    assert sum(r[1] is not None for r in expected) > 100 and any(r[1] not in (None, r[2]) for r in expected)
    assert found(docs_of(spark, texts, word=texts, n=texts)) == expected


def test_large_blocks_are_compared_in_tiles(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK", 7)
    texts = made_words(random.Random(2), "ab", 300)
    assert found(docs_of(spark, texts)) == brute_force(texts)


def test_long_words_and_ties(spark):
    long = "ab" * 40_000
    texts = [f"{long} " * 3, f"{long}x " * 6, "latte " * 3, "latta " * 6, "lattb " * 6]
    rows = {r[0]: r for r in found(docs_of(spark, texts))}
    assert rows[long][1] == long + "x" and rows["latte"][1] == "latta" and rows["latta"][1] is None


def test_no_words_at_all(spark):
    assert found(docs_of(spark, [])) == found(docs_of(spark, [None, "", "tiny", "lonely words"])) == []


def test_a_vocabulary_is_never_sent_whole_to_every_task(spark, capsys):
    docs = docs_of(spark, ["letter lettre letters ladder"] * 3)
    spelling._blocks(runtime.materialize(spelling.count_words(docs))).explain()
    group_spellings(docs).explain()
    assert "Broadcast" not in capsys.readouterr().out
