"""Byte-level BPE token ids of whole texts, and where each token lies in its text.

The vocabulary is a ``tokenizers`` JSON file.  Its merges are in the order of its ids, so the ids can
be computed from the vocabulary alone, which ``tiktoken`` does about three times faster; the tests
compare both libraries.  ``tokenizers`` itself encodes the few texts that the other reads differently or
not at all: those that spell an added token, and those with very long runs of white space.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

VOCABULARY = "byte_bpe_50k.json"
# The split into words of this family of vocabularies.
_WORDS = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

# Beyond some 999,000 characters a run of white space exhausts the faster library's stack.
_LONG_RUN = 100_000
_long_space = re.compile(rf"\s{{{_LONG_RUN}}}")


def default_vocabulary() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in the file."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=2)
def _content(path: str) -> dict:
    with open(path, encoding="utf-8") as file:
        return json.load(file)


def added_tokens(path: str) -> dict[str, int]:
    """Strings that stand for one token wherever they occur, with their ids."""
    return {x["content"]: x["id"] for x in _content(path).get("added_tokens", [])}


@lru_cache(maxsize=2)
def encoding(path: str) -> tiktoken.Encoding:
    letters, added = _byte_letters(), added_tokens(path)
    ranks = {bytes(letters[c] for c in token): i for token, i in _content(path)["model"]["vocab"].items() if token not in added}
    return tiktoken.Encoding(os.path.basename(path), pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=2)
def _reference(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


@lru_cache(maxsize=2)
def token_bytes(path: str) -> np.ndarray:
    """How many UTF-8 bytes each id stands for."""
    known, added = encoding(path), added_tokens(path)
    sizes = np.zeros(max([known.max_token_value, *added.values()]) + 1, dtype=np.int64)
    for token in known.token_byte_values():
        sizes[known.encode_single_token(token)] = len(token)
    for token, i in added.items():
        sizes[i] = len(token.encode())
    return sizes


def encode(path: str, text: str | None) -> np.ndarray:
    text = text or ""
    if any(token in text for token in added_tokens(path)) or (len(text) >= _LONG_RUN and _long_space.search(text)):
        ids = _reference(path).encode(text, add_special_tokens=False).ids
    else:
        ids = encoding(path).encode_ordinary(text)
    return np.array(ids, dtype="<u4")
