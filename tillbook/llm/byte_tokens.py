"""Token ids of a byte-level BPE vocabulary, as the ``tokenizers`` library gives them.

The file of that library is read, but ``tiktoken`` does the merging, which is several
times faster and gives the same ids.
"""

from __future__ import annotations

import json
from array import array
from functools import lru_cache

import tiktoken

from tillbook.llm.bpe import BYTE_CHARACTERS

# How byte-level vocabularies of this kind cut a text before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class ByteTokens:
    """Encoder of the text ``spec`` of one tokenizer file."""

    def __init__(self, spec: str):
        parts = json.loads(spec)
        if parts["pre_tokenizer"]["type"] != "ByteLevel" or parts["normalizer"]:
            raise ValueError("this is no plain byte-level vocabulary")
        byte = {chr(c): b for b, c in BYTE_CHARACTERS.items()}
        self.added = {t["content"]: t["id"] for t in parts["added_tokens"]}
        ranks = {bytes(byte.get(c, ord(c) & 255) for c in token): i
                 for token, i in parts["model"]["vocab"].items() if token not in self.added}
        self.coder = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks,
                                       special_tokens=self.added)

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        if any(token in text for token in self.added):
            return array("I", self.coder.encode(text, allowed_special="all")).tobytes()
        return array("I", self.coder.encode_ordinary(text)).tobytes()


@lru_cache(maxsize=2)
def byte_tokens(spec: str) -> ByteTokens:
    """The encoder of a tokenizer file's text, made once in each Python process."""
    return ByteTokens(spec)
