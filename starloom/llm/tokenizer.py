"""Byte-pair encoding on the executors."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np

#: How the tokenizer splits text before it merges bytes within each part.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: White space of such length exhausts the pattern's search.
LONG_SPACE = 5_000
_LONG_SPACE = re.compile(r"\s{%d}" % LONG_SPACE)


def tokenizer_dir(folder: str | None) -> str:
    """The folder of tokenizer files: ``folder``, or what ``TOKENIZER_DIR`` names."""
    return folder or os.environ["TOKENIZER_DIR"]


@lru_cache(maxsize=2)
def load(folder: str):
    """The byte-level BPE of 50,257 ids whose merges ``byte_bpe_50k.tiktoken`` lists by rank.

    It gives the ids that the ``tokenizers`` library gives with ``byte_bpe_50k.json``, several times faster."""
    import tiktoken

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    # The name leads to the same vocabulary in the other library's format.
    return tiktoken.Encoding(os.path.join(folder, "byte_bpe_50k"), pat_str=PATTERN, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: len(ranks)})


@lru_cache(maxsize=2)
def _patient(path: str):
    """The slower tokenizer that takes white space of any length."""
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(path)
    found.encode_special_tokens = True
    return found


def encode_plain(tokenizer, text: str) -> np.ndarray:
    """The ids of ``text`` as unsigned 32-bit integers, with the end-of-text marker as ordinary text."""
    if len(text) >= LONG_SPACE and _LONG_SPACE.search(text):
        return np.array(_patient(tokenizer.name + ".json").encode(text, add_special_tokens=False).ids, dtype="<u4")
    return np.array(tokenizer.encode_ordinary(text), dtype="<u4")


def encode(tokenizer, text: str) -> np.ndarray:
    """The ids of ``text`` as unsigned 32-bit integers. The end-of-text marker is one id."""
    if END_OF_TEXT not in text:
        return encode_plain(tokenizer, text)
    marker = np.array([tokenizer.eot_token], dtype="<u4")
    parts = [x for part in text.split(END_OF_TEXT) for x in (encode_plain(tokenizer, part), marker)]
    return np.concatenate(parts[:-1])
