"""Quality rules by likelihood ratio: counts compared with brute force, verdicts on held-out texts."""

import random
from collections import Counter

import pytest

from starloom.llm.likelihood import keep_likely
from tests.llm.made_texts import ODD, docs_of


def counted(text):
    words = (text or "").encode().split()
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if times[run] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    return (len(words), sum(len(w.decode()) for w in words), sum((text or "").count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(repeated))


def plain(draw, words=120):
    return " ".join(draw.choice(["sun", "tree", "river", "stone", "cloud"]) + str(draw.randint(0, 300)) for _ in range(words))


def test_counts_equal_brute_force(spark):
    draw = random.Random(4)
    texts = ODD + ["\n".join(" ".join(draw.choice("ab*é|") for _ in range(draw.randint(0, 6))) for _ in range(30)) for _ in range(60)]
    rows = sorted(keep_likely(docs_of(spark, texts, kept=texts, slot=texts), docs_of(spark, []).select("doc_id")).collect())
    assert [tuple(r)[1:6] for r in rows] == [counted(t) for t in texts]
    assert all(r["base_failed"] == (r["n_words"] < 50 or 100 * r["n_repeat_words"] > 50 * r["n_words"]) for r in rows)
    assert all(r["kept"] == (not r["base_failed"]) and r["likeness"] == pytest.approx(0, abs=1e-6) for r in rows)  # nothing is trusted


def test_held_out_texts_are_judged_by_their_likeness(spark):
    draw = random.Random(8)
    # Invented marks of junk after every second word.
    junk = lambda: " ".join(w + ("", " buy%% now!!")[i % 2] for i, w in enumerate(plain(draw).split()))
    texts = [junk() if i % 4 == 0 else plain(draw) for i in range(800)]
    trusted = spark.createDataFrame([(i,) for i in range(400) if i % 4] * 2 + [(None,)], "doc_id bigint")
    rows = sorted(keep_likely(docs_of(spark, texts), trusted).collect())
    assert [r["kept"] for r in rows[400:]] == [i % 4 > 0 for i in range(400, 800)]
    assert sorted(keep_likely(docs_of(spark, texts).repartition(5), trusted).collect()) == rows


def test_few_trusted_texts_reject_nothing_clean(spark):
    draw = random.Random(9)
    rows = keep_likely(docs_of(spark, [plain(draw) for _ in range(200)]), spark.createDataFrame([(3,)], "doc_id bigint")).collect()
    assert all(r["kept"] for r in rows)


def test_empty_tables(spark):
    none = docs_of(spark, [])
    assert keep_likely(none, none.select("doc_id")).count() == 0
