"""Corpus operators on small invented rows, compared with brute force or an exact round trip."""

import math
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import tokenizer
from starloom.llm.components import connected_components
from starloom.llm.fingerprints import fingerprint_edits, in_blocks, with_next
from starloom.llm.grading import grade_documents
from starloom.llm.minhash import near_duplicates
from starloom.llm.mixing import capped_targets, mix_sources
from starloom.llm.packing import cutting_patterns, pack_documents
from starloom.llm.preferences import preference_pairs
from starloom.llm.sharding import contiguous_cuts, shard_by_size, smallest_capacity
from starloom.llm.token_counts import TokenTree, count_tokens_after_edits
from starloom.llm.urls import judge_urls
from starloom.llm.vectors import near_duplicate_vectors

# Made-up texts: NULL, empty, blank, repeated, very long, and without a word break.
ODD = [None, "", " \n ", "one", "same text here", "same text here", "word " * 30_000, "x" * 50_000, "é漢字 \t<|endoftext|> a.b\n\nc"]


def _docs(spark, texts, **more):
    rows = [(i, t, *[v[i] for v in more.values()]) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string" + "".join(f", {k} string" for k in more))


def test_smallest_capacity_equals_brute_force():
    draw = random.Random(5)
    for _ in range(300):
        sizes = [draw.randint(1, 30) for _ in range(draw.randint(1, 9))]
        shards = draw.randint(1, 4)

        def best(at, left):
            if left == 1:
                return sum(sizes[at:])
            return min(max(sum(sizes[at:cut]), best(cut, left - 1)) for cut in range(at, len(sizes) + 1))

        assert smallest_capacity(sizes, shards) == best(0, shards)
        edges = [0, *contiguous_cuts(sizes, shards), len(sizes)]
        assert edges == sorted(edges) and max(sum(sizes[a:b]) for a, b in zip(edges, edges[1:])) == best(0, shards)


def test_shards_hold_every_row_once_and_equal_texts_together(spark):
    rows = shard_by_size(_docs(spark, ODD, slot=ODD), 3).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(ODD)))
    by_id = {r["doc_id"]: r for r in rows}
    assert by_id[4]["shard"] == by_id[5]["shard"]
    assert all(by_id[i]["size"] == len((t or "").encode()) + 8 and by_id[i]["text_crc32"] == zlib.crc32((t or "").encode())
               for i, t in enumerate(ODD))
    for shard in {r["shard"] for r in rows}:
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert shard_by_size(_docs(spark, []), 3).count() == 0


def test_capped_targets_share_the_excess():
    assert capped_targets([10, 100, 100], [5, 1, 1], 210, 2) == [20, 95, 95]


def test_mix_takes_what_the_targets_say(spark):
    texts = ["w " * (50 + i % 40) for i in range(400)] + [None, ""]
    docs = _docs(spark, texts, source=["a", "b", None, "a"] * 100 + ["a", "b"])
    taken, mix = mix_sources(docs, block=16)
    rows = taken.join(docs, "doc_id").collect()
    for source in ("a", "b", None):
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 4 * 16
    assert all(r["taken"] <= 2 * r["size"] for r in rows)
    assert mix.agg(F.sum("length")).first()[0] == sum(r["taken"] for r in rows)
    assert sorted(taken.collect()) == sorted(mix_sources(docs, block=16)[0].collect())
    assert mix_sources(_docs(spark, [], source=[]))[0].count() == 0


def test_small_sources_get_their_whole_target(spark):
    sizes = [5, 9, 20, 33, 40, 70, 3000]
    docs = _docs(spark, ["w " * n for n in sizes], source=list("abcdefg"))
    taken, mix = mix_sources(docs, weights=[1])
    assert all(r["taken"] == math.floor(r["target"] + 0.5) > 0 for r in taken.collect())
    slots = sorted(r["slot"] for r in mix.select("slot").distinct().collect())
    assert slots == list(range(len(slots)))


def test_packed_pieces_hold_every_token_once(spark):
    codec = tokenizer.load(tokenizer.tokenizer_dir(None))
    rows = pack_documents(_docs(spark, ODD + ["some words " * 40] * 60), keep_ids=True).collect()
    for doc_id, text in enumerate(ODD):
        pieces = sorted((r for r in rows if r["doc_id"] == doc_id), key=lambda r: r["start"])
        ids = np.concatenate([np.frombuffer(r["ids"], "<u4") for r in pieces]).tolist()
        assert ids == [*tokenizer.encode(codec, text or "").tolist(), 1] and pieces[0]["doc_tokens"] == len(ids)
        assert [r["start"] for r in pieces] == np.cumsum([0] + [r["length"] for r in pieces])[:-1].tolist()
    for sequence in {r["sequence_id"] for r in rows}:
        at = 0
        for piece in sorted((r for r in rows if r["sequence_id"] == sequence), key=lambda r: r["offset"]):
            assert piece["offset"] == at
            at += piece["length"]
        assert at <= 2048
    assert pack_documents(_docs(spark, [])).count() == 0


@pytest.mark.parametrize("pieces", [10**3, 10**5, 10**8, 10**11])
def test_packing_plans_stay_near_the_least_possible(pieces):
    units = np.arange(129)
    for shares in (1.0 * (units > 0), np.exp(-units / 20) * (units > 0), np.where(units > 70, 1, 0.05) * (units > 0)):
        counts = np.floor(pieces * shares / shares.sum()).astype(np.int64)
        plan = cutting_patterns(counts, 128)
        assert (sum(pattern * times for pattern, times in plan) == counts).all()
        assert all(pattern @ units <= 128 for pattern, _ in plan)
        least = max(math.ceil(counts @ units / 128), counts[65:].sum())
        assert sum(times for _, times in plan) <= 1.03 * least + 1


def test_ids_equal_those_of_the_tokenizers_library():
    from tokenizers import Tokenizer

    folder = tokenizer.tokenizer_dir(None)
    theirs, ours = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), tokenizer.load(folder)
    for text in filter(None, ODD):
        assert theirs.encode(text, add_special_tokens=False).ids == tokenizer.encode(ours, text).tolist()


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(links, "a bigint, b bigint"), "a", "b").collect())
    assert found == {i: 10 for i in range(10, 41)} | {i: 100 for i in range(100, 130)}


def test_near_duplicates_equal_brute_force(spark):
    draw = random.Random(2)
    texts = list(ODD)
    for _ in range(25):
        words = [f"w{draw.randint(0, 5000)}" for _ in range(draw.randint(5, 150))]
        for _ in range(draw.randint(1, 6)):
            texts.append(" ".join(w if draw.random() > 0.02 else "new" for w in words))
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + 3]) for i in range(len(words) - 2)} or ({tuple(words)} if words else set()))
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                x, y = sorted((component[i], component[j]))
                component = [x if c == y else c for c in component]
    rows = sorted(near_duplicates(_docs(spark, texts), 3, 85).collect())
    assert [(r["n_shingles"], r["component_id"]) for r in rows] == [(len(s), c) for s, c in zip(sets, component)]
    assert near_duplicates(_docs(spark, [])).count() == 0


def test_vector_groups_equal_brute_force(spark):
    draw = np.random.default_rng(4)
    base = draw.standard_normal((20, 16))
    rows = [(i, (base[i % 20] + draw.normal(0, 0.04, 16)).tolist(), int(i % 2)) for i in range(200)]
    rows += [(200, None, 1), (201, [0.0] * 16, 1), (202, [math.nan] * 16, 1), (203, [None, 1.0], 1), (204, rows[0][1], None)]
    got = {r["vec_id"]: r for r in near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")).collect()}
    vectors = np.array([r[1] for r in rows[:200]], dtype=np.float32).astype(float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows[:200]])
    near = (vectors @ vectors.T >= 0.98) & (labels[:, None] == labels) & ~np.eye(200, dtype=bool)
    assert [got[i]["n_links"] for i in range(200)] == near.sum(axis=1).tolist()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(200, 205))


def _vector_table(spark, rows):
    return spark.createDataFrame([(i, r, 0) for i, r in enumerate(rows.tolist())], "vec_id bigint, embedding array<float>, label int")


def test_sorted_passes_find_links_among_crowded_vectors(spark):
    draw = np.random.default_rng(6)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    # One label whose vectors have a mean cosine of 0.95, and 500 of them once more, slightly moved.
    rows = unit(unit(draw.standard_normal(64)) + 0.2294 * unit(draw.standard_normal((12_000, 64))))
    rows = np.concatenate([rows, unit(rows[:500] + 0.19 * unit(draw.standard_normal((500, 64))))]).astype(np.float32)
    exact = unit(rows.astype(float))
    expected = np.concatenate([(part @ exact.T >= 0.98).sum(axis=1) - 1 for part in np.split(exact, 25)])
    got = {r["vec_id"]: r for r in near_duplicate_vectors(_vector_table(spark, rows)).collect()}
    links = np.array([got[i]["n_links"] for i in range(12_500)])
    assert expected.sum() > 500 and (links <= expected).all() and links.sum() >= 0.95 * expected.sum()


def test_copies_and_large_groups_of_near_vectors(spark):
    draw = np.random.default_rng(3)
    far = draw.standard_normal((900, 32))
    # 700 near copies of one vector, many blocks long, and 400 exact copies of another.
    rows = np.concatenate([far, far[0] + 0.02 * draw.standard_normal((700, 32)), np.repeat(far[1:2], 400, axis=0)])
    got = {r["vec_id"]: r for r in near_duplicate_vectors(_vector_table(spark, rows), window=32).collect()}
    assert [got[i]["n_links"] for i in (1, 1600, 1999)] == [400] * 3 and got[1999]["component_id"] == 1
    near = [got[i] for i in (0, *range(900, 1600))]
    assert {r["component_id"] for r in near} == {0} and sum(r["n_links"] for r in near) >= 0.95 * 701 * 700
    assert max(r["n_links"] for r in near) <= 700 and sum(r["kept"] for r in got.values()) == 900
    assert near_duplicate_vectors(_vector_table(spark, rows[:0])).count() == 0


def test_grades_on_held_out_texts(spark):
    draw = random.Random(8)
    plain = lambda: " ".join(draw.choice(["sun", "tree", "river", "stone", "cloud"]) + str(draw.randint(0, 300)) for _ in range(40))
    # Invented marks of spam and of insults.
    texts = [plain() + ("", " insult", " buy%%%")[i % 3] for i in range(900)] + [None, ""]
    ratings = spark.createDataFrame([(i, (2, 1, 0)[i % 3]) for i in range(600)], "doc_id bigint, grade int")
    rows = {r["doc_id"]: r for r in grade_documents(_docs(spark, texts), ratings).collect()}
    assert np.mean([rows[i]["kept"] == (i % 3 == 0) for i in range(600, 900)]) > 0.97
    assert len(rows) == 902 and grade_documents(_docs(spark, texts[:2]), ratings.limit(0)).where("kept").count() == 2


def test_few_and_mostly_poor_ratings_reject_no_clean_text(spark):
    texts = [f"plain text number {i}" + " odd" * (i % 5 > 2) for i in range(60)]
    ratings = spark.createDataFrame([(i, 0 if i % 5 > 2 else 2) for i in range(50)], "doc_id bigint, grade int")
    rows = grade_documents(_docs(spark, texts + [None]), ratings).collect()
    assert all(r["kept"] for r in rows if r["text"] is None or "odd" not in r["text"])


def test_token_trees_follow_random_edits():
    codec, draw = tokenizer.load(tokenizer.tokenizer_dir(None)), random.Random(3)
    parts = ["the ", "a", " ", "  ", "\n", "'s", "12", ". ", "é", "漢字", "\t", "word word "]
    some = lambda most: "".join(draw.choice(parts) for _ in range(draw.randint(0, most)))
    for _ in range(150):
        tree = TokenTree(some(900), codec)
        for _ in range(5):
            start = draw.randint(0, len(tree.text))
            end, new = start + draw.choice((0, 1, 5, 700)), some(60)
            expected = tree.text[:start] + new + tree.text[end:]
            tree.edit(start, end, new)
            assert tree.text == expected and tree.tokens == len(tokenizer.encode(codec, expected))


def test_token_counts_of_odd_rows(spark):
    edits = F.array(F.struct(F.lit(0).alias("start"), F.lit(0).alias("end"), F.lit("new ").alias("new")))
    rows = count_tokens_after_edits(_docs(spark, ODD).withColumn("edits", F.when(F.col("doc_id") != 3, edits))).collect()
    codec = tokenizer.load(tokenizer.tokenizer_dir(None))
    for r in rows:
        text = ODD[r["doc_id"]] or ""
        edited = text if r["doc_id"] == 3 else "new " + text
        assert (r["tokens"], r["edited_tokens"]) == (len(tokenizer.encode(codec, text)), len(tokenizer.encode(codec, edited)))


def test_fingerprints_measure_shared_paragraphs(spark):
    lines = [f"line {i}" for i in range(200)]
    texts = ["\n".join(lines), "\n".join(lines[:150] + ["other"] * 50), "", None, "alone", "\n".join(lines)]
    versions = with_next(_docs(spark, texts)).withColumn("edited", F.lit("\n".join(lines[:100])))
    rows = sorted(fingerprint_edits(versions).collect())
    assert rows[0]["near_next"] == pytest.approx(150 / 201) and rows[0]["near_edited"] == pytest.approx(0.5)
    assert rows[0]["fingerprint"] == rows[5]["fingerprint"] and rows[5]["near_next"] == 1  # the first follows the last
    assert rows[2]["near_next"] == 1 and rows[3]["near_next"] == 0 and rows[4]["n_chars"] == 5


def test_fingerprints_of_one_line_texts_keep_unchanged_sentences(spark):
    texts = ["One is here. Two is here! Is three here? Four is here.", "第一句。第二句！第三句？第四句。"]
    edited = F.when(F.col("doc_id") == 0, "One is here. Two is here! Is three here? Changed.").otherwise("第一句。第二句！第三句？新。")
    rows = fingerprint_edits(with_next(_docs(spark, texts)).withColumn("edited", edited)).collect()
    assert [r["near_edited"] for r in rows] == pytest.approx([3 / 5, 3 / 5])


def test_likeness_of_long_texts_follows_from_the_returned_digests(spark):
    draw = random.Random(7)
    long = "\n".join(f"line {i}" for i in range(20_000))
    texts = [long, long.replace("1", "one"), *["\n".join(f"l{draw.randint(0, 40)}" for _ in range(draw.randint(0, 60))) for _ in range(120)]]
    edited = F.substring("text", F.lit(1), F.floor(F.length("text") * 3 / 4).cast("int"))
    rows = sorted(fingerprint_edits(with_next(_docs(spark, texts, row=texts)).withColumn("edited", edited)).collect())
    share = lambda a, b: len(set(a) & set(b)) / len(set(a) | set(b)) if a or b else 1
    for row, following in zip(rows, rows[1:] + rows[:1]):
        assert row["near_edited"] == pytest.approx(share(row["passages"], row["edited_passages"]))
        assert row["near_next"] == pytest.approx(share(row["passages"], following["passages"]))
        assert len(row["passages"]) == len({line for line in texts[row["doc_id"]].split("\n") if line})
    none = with_next(_docs(spark, []))
    assert fingerprint_edits(none.withColumn("edited", F.col("text"))).count() == 0


def test_neighbours_of_sparse_missing_and_repeated_ids(spark):
    ids = [i << 45 for i in range(300)] + [None] * 300 + [5] * 300
    docs = spark.createDataFrame([(d, f"text {i}") for i, d in enumerate(ids)], "doc_id bigint, text string")
    blocks = [r["count"] for r in in_blocks(docs).groupBy("block").count().collect()]
    assert 4 <= len(blocks) <= 8 and max(blocks) < 300
    rows = with_next(docs).collect()
    follows = {r["text"]: r["next"] for r in rows}
    assert len(rows) == 900 and len(set(follows.values())) == 900
    assert all(follows[f"text {i}"] == f"text {i + 1}" for i in range(1, 299))


def test_url_rules_and_mined_verdicts(spark):
    # Invented addresses.
    urls = [f"https://a{i % 7}.example.org/{p}/x" for i in range(60) for p in ("en", "es")] + [
        "HTTP://WWW.Example.ORG/en/12?q", "https://shop.net/es/9", "https://shop.net/en/9", "no scheme", None, "https://org"]
    rows = sorted(judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")).collect())[120:]
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in rows[:3]] == [
        ("www.example.org", "/en/12", "example.org/en/1", "block"), ("shop.net", "/es/9", None, "block"),
        ("shop.net", "/en/9", None, "allow")]
    assert [(r["host"], r["path"], r["rule"]) for r in rows[3:]] == [("", "", None), ("", "", None), ("org", "", None)]


def test_a_host_named_like_a_verdict_is_judged_like_others(spark):
    urls = ["https://=allow.org/x", "https://.allow.org/x", "https://allow.org/allow", "https://=allow.net/x"]
    assert judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")).count() == 4


def test_many_words_that_occur_together_are_mined_as_one(spark):
    words = "/".join("w" + chr(97 + i // 26) + chr(97 + i % 26) for i in range(40))
    # Invented addresses: all blocked pages share 40 words, other pages hold some of them.
    urls = [f"https://a.example.org/es/{words}"] * 30 + ["https://b.example.org/fr/good"] * 70 + [
        f"https://shop.net/{words}", "https://shop.net/wab", "https://shop.net/good", "https://shop.net/other"]
    rows = sorted(judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")).collect())
    assert [r["verdict"] for r in rows[100:]] == ["block", "block", "allow", "allow"]


def test_grades_replace_columns_of_their_names(spark):
    docs = _docs(spark, ["some text"] * 4, kept=["a"] * 4, top_probability=["b"] * 4)
    ratings = spark.createDataFrame([(0, 0), (1, 2)], "doc_id bigint, grade int")
    rows = grade_documents(docs, ratings).collect()
    assert len(rows) == 4 and all(r["kept"] is True for r in rows)


def test_tokens_of_long_white_space():
    codec = tokenizer.load(tokenizer.tokenizer_dir(None))
    tree = TokenTree("word" + " " * 1_000_000 + "end", codec)
    assert tree.tokens == len(tokenizer.encode(codec, tree.text)) > 1
    short = "a<|endoftext|>b" + " " * 4_990 + "\n\tc"
    assert tokenizer.encode(codec, short + " " * 20).tolist() == tokenizer.encode(codec, short).tolist() + codec.encode_ordinary(" " * 20)


def test_preference_pairs_share_the_prompt_once(spark):
    # Made-up chat turns.
    schema = "conv_id bigint, turn bigint, role string, text string"
    good = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (2, 0, None, None), (3, 0, "user", "x"), (None, 0, "user", "y")]
    bad = [(1, 0, "user", "hi"), (1, 1, "assistant", "no"), (2, 0, None, None), (None, 0, "user", "y")]
    rows = sorted(preference_pairs(spark.createDataFrame(good, schema), spark.createDataFrame(bad, schema)).collect())
    assert [r["conv_id"] for r in rows] == [1, 2]
    assert rows[0]["prompt"] == "<|user|>\nhi\n" and [tuple(t) for t in rows[0]["rejected"]] == [("<|assistant|>\nno\n", True)]
    assert rows[1]["prompt_turns"] == 1 and rows[1]["chosen"] == []
