"""Made-up texts and tables that the tests of corpus operators share."""

#: NULL, empty, blank, repeated and very long texts, some without a word break, and a million spaces.
ODD = [None, "", " \n ", "one", "same text here", "same text here", "word " * 30_000, "x" * 50_000, " " * 1_000_000 + "end",
       "é漢字 \t<|endoftext|> a.b\n\nc", "a\x00b ﬁ é 　"]


def docs_of(spark, texts, **more):
    """``doc_id`` (from 0) and ``text``, with further string columns."""
    rows = [(i, t, *[v[i] for v in more.values()]) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string" + "".join(f", {k} string" for k in more))
