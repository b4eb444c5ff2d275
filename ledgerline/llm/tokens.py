"""Token ids of texts from a byte-level BPE vocabulary in a ``tokenizers`` JSON file."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How these vocabularies cut a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.json"
#: A token of its own wherever a text has this name.
MARK = "<|endoftext|>"
#: Follows each document.
END_OF_TEXT = 2
#: The merge ranks' library fails on about a million white-space characters in a row.
LONG_SPACE = 100_000


class Coder(NamedTuple):
    """A vocabulary: its file, its merge ranks, the names of its special tokens and the bytes in each token."""

    path: str
    ranks: tiktoken.Encoding
    special: tuple[str, ...]
    sizes: np.ndarray


def tokenizer_path(folder: str | None = None, name: str = VOCABULARY) -> str:
    """The file in ``folder``, or in the one that TOKENIZER_DIR names where this runs."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def encoding(path: str) -> Coder:
    """The vocabulary as merge ranks, which encode several times faster than the file's own library, to the same ids.

    The file writes each byte as a printable character: itself where it is one, else one from 256 on.
    """
    with open(path, encoding="utf-8") as file:
        whole = json.load(file)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    special = {t["content"]: t["id"] for t in whole["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in whole["model"]["vocab"].items() if token not in special}
    sizes = np.zeros(max([*ranks.values(), *special.values()]) + 1, np.int64)
    for token, i in [*ranks.items(), *((name.encode(), i) for name, i in special.items())]:
        sizes[i] = len(token)
    return Coder(path, tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special), tuple(special), sizes)


@lru_cache(maxsize=2)
def whole_tokenizer(path: str) -> Tokenizer:
    """The vocabulary in the file's own library."""
    return Tokenizer.from_file(path)


def encode(text: str | None, coder: Coder) -> np.ndarray:
    """Ids as unsigned 32-bit numbers; the name of a special token in a text gives that token.

    Texts with very long white space go through the file's own library.
    """
    if not text:
        return np.zeros(0, np.uint32)
    if len(text) >= LONG_SPACE and re.search(rf"\s{{{LONG_SPACE}}}", text):
        return np.asarray(whole_tokenizer(coder.path).encode(text, add_special_tokens=False).ids, np.uint32)
    return np.asarray(coder.ranks.encode_to_numpy(text, allowed_special="all"), np.uint32)
