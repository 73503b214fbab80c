"""Token alignment of two tokenizers, compared with a walk over the bytes."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from starloom.llm import alignment, tokenizer
from starloom.llm.alignment import align_tokenizers, coalesce_intervals
from tests.llm.made_texts import ODD, docs_of


def walked(texts):
    """For each text its A and B ids and the groups between the places where both end a token."""
    folder = tokenizer.tokenizer_dir(None)
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    codec = tokenizer.load(folder)
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    for text in texts:
        b = second.encode(text or "")
        pieces = [second.id_to_piece(i) for i in b]
        pieces = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
        if not text or b"".join(pieces) != f" {text}".encode():
            yield None
            continue
        a = first.encode(" " + text, add_special_tokens=False).ids
        a_end = np.cumsum([len(codec.decode_single_token_bytes(i)) for i in a]).tolist()
        b_end = np.cumsum([len(p) for p in pieces]).tolist()
        groups, i, j = [], 0, 0
        for end in sorted(set(a_end) & set(b_end)):
            x, y = a_end.index(end, i) + 1, b_end.index(end, j) + 1
            groups.append((a[i:x], b[j:y]))
            i, j = x, y
        yield groups


def expected(texts):
    found = list(walked(texts))
    pairs = Counter((g[0][-1], g[1][-1]) for groups in found for g in groups or [])
    highest = Counter()
    for (_, b), n in pairs.items():
        highest[b] = max(highest[b], n)
    for groups in found:
        if groups is None:
            yield 0, 0, 0, 0, 0, 0, ""
            continue
        links = [(g[0][-1], g[1][-1]) for g in groups]
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        yield (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
               sum(pairs[link] == highest[link[1]] for link in links), sum(pairs[link] for link in links), hashlib.sha256(written.encode()).hexdigest())


def test_alignment_equals_a_walk_over_the_bytes(spark):
    draw = random.Random(3)
    parts = ["the ", "unbelievable", " ", "  ", "\n", "'s", "12", ". ", "é", "漢字", "\t", "Straße ", "<s>", "🙂", "token"]
    texts = ODD + ["".join(draw.choice(parts) for _ in range(draw.randint(1, 60))) for _ in range(150)]
    rows = sorted(align_tokenizers(docs_of(spark, texts, pairs=texts, row=texts)).collect())
    assert [tuple(r)[1:] for r in rows] == list(expected(texts))


def test_joined_by_shuffling_the_result_is_the_same(spark, monkeypatch):
    docs = docs_of(spark, ["some words here", "some other words", "some words here", None])
    sent = sorted(align_tokenizers(docs).collect())
    monkeypatch.setattr(alignment, "SENT_PAIRS", 0)
    assert sorted(align_tokenizers(docs).collect()) == sent and len(sent) == 4


def test_intervals_coalesce_where_they_touch_none():
    starts, ends = np.array([5, 0, 2, 9, 5]), np.array([7, 3, 5, 10, 9])
    assert coalesce_intervals(starts, ends).tolist() == [1, 0, 0, 2, 1]


def test_empty_table(spark):
    assert align_tokenizers(docs_of(spark, [])).count() == 0
