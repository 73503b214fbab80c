"""Keep token counts of documents up to date as they are edited, without encoding them anew."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm import tokenizer

#: Characters after which a leaf ends at its next sure boundary.
LEAF = 512
#: Between a letter or digit and a space or line break the tokenizer always splits, whatever stands around.
BOUNDARY = re.compile(r"[0-9A-Za-z](?=[ \n])")


def leaf_ends(text: str, start: int = 0, end: int | None = None) -> list[int]:
    """Where the leaves of ``text[start:end]`` end; both ends must be sure boundaries."""
    end = len(text) if end is None else end
    ends = []
    while start < end:
        found = BOUNDARY.search(text, start + LEAF)
        start = min(found.end(), end) if found else end
        ends.append(start)
    return ends


def sums(leaves: np.ndarray) -> np.ndarray:
    """A segment tree over the rows of ``leaves``: node ``i`` is the sum of nodes ``2 i`` and ``2 i + 1``, node 1 the
    whole, and the leaves stand in the second half."""
    width = 1 << max(0, len(leaves) - 1).bit_length()
    tree = np.zeros((2 * width, 2), dtype=np.int64)
    tree[width:width + len(leaves)] = leaves
    while width > 1:
        width //= 2
        tree[width:2 * width] = tree[2 * width:4 * width].reshape(width, 2, 2).sum(axis=1)
    return tree


class TokenTree:
    """The leaves of one text, each with its characters and tokens, under their subtree sums."""

    def __init__(self, text: str, codec):
        self.text, self.codec = text, codec
        self.encoded = 0
        self.tree = sums(self._measure(0, leaf_ends(text)))

    @property
    def tokens(self) -> int:
        return int(self.tree[1, 1])

    def _measure(self, start: int, ends: list[int]) -> np.ndarray:
        rows = []
        for end in ends:
            rows.append((end - start, len(tokenizer.encode(self.codec, self.text[start:end]))))
            self.encoded += end - start
            start = end
        return np.array(rows, dtype=np.int64).reshape(-1, 2)

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """The leaf that holds the character at ``position``, and where it starts: a descent by the sums."""
        node, start = 1, 0
        while node < len(self.tree) // 2:
            node *= 2
            if position - start >= self.tree[node, 0]:
                start += int(self.tree[node, 0])
                node += 1
        return node - len(self.tree) // 2, start

    def edit(self, start: int, end: int, new: str) -> None:
        """Replace ``text[start:end]`` by ``new``. Only the touched leaves and one character's context on either
        side are encoded again; with an equal number of leaves only the sums above them change."""
        old = len(self.text)
        start, end = min(max(start, 0), old), min(max(start, end, 0), old)
        self.text = self.text[:start] + new + self.text[end:]
        if not old:
            self.tree = sums(self._measure(0, leaf_ends(self.text)))
            return
        first, begin = self._leaf_at(max(start - 1, 0))
        last, behind = self._leaf_at(min(end, old - 1))
        width = len(self.tree) // 2
        stop = behind + int(self.tree[width + last, 0]) + len(new) - (end - start)
        leaves = self._measure(begin, leaf_ends(self.text, begin, stop))
        if len(leaves) == last - first + 1:
            self.tree[width + first:width + last + 1] = leaves
            low, high = (width + first) // 2, (width + last) // 2
            while low:
                self.tree[low:high + 1] = self.tree[2 * low:2 * high + 2].reshape(-1, 2, 2).sum(axis=1)
                low, high = low // 2, high // 2
        else:
            present = self.tree[width:]
            kept = np.concatenate([present[:first], leaves, present[last + 1:]])
            self.tree = sums(kept[kept[:, 0] > 0])


def count_tokens_after_edits(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Count the tokens of each row of ``docs`` (``doc_id``, ``text``, ``edits``) before and after its edits.

    ``edits`` is an array of ``start``, ``end`` (in characters of the text as the edits before left it) and ``new``.
    Returns ``doc_id``, ``tokens``, ``edited_tokens`` and ``encoded_chars``: the characters that the edits made it
    encode again. NULL texts count as empty, NULL edits as none, and places past the end as the end. The
    counts equal those of encoding the whole texts."""
    folder = tokenizer.tokenizer_dir(tokenizer_folder)

    @F.pandas_udf("tokens bigint, edited_tokens bigint, encoded_chars bigint")
    def count(texts: pd.Series, edits: pd.Series) -> pd.DataFrame:
        codec, rows = tokenizer.load(folder), []
        for text, changes in zip(texts, edits):
            tree = TokenTree(text or "", codec)
            tokens, tree.encoded = tree.tokens, 0
            for change in changes if changes is not None else ():
                tree.edit(change["start"] or 0, change["end"] or 0, change["new"] or "")
            rows.append((tokens, tree.tokens, tree.encoded))
        return pd.DataFrame(rows, columns=["tokens", "edited_tokens", "encoded_chars"])

    return docs.withColumn("counts", count("text", "edits")).select("doc_id", "counts.*")
