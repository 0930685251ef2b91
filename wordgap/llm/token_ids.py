"""Token ids of whole texts from a public byte-level BPE tokenizer file.

The vocabulary is read from a ``tokenizers`` JSON file.  In a byte-level file
merges are listed in the order of their ids, so the ids double as merge ranks
and ``tiktoken`` yields the same ids in a fraction of the time.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_TEXT_ID = 1
#: How the vocabulary's texts are split before merging, in tiktoken's notation.
SPLIT_PATTERN = (r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++"
                 r"|\s++$|\s+(?!\S)|\s")


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the byte-level file in the folder named by TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _byte_of_character() -> dict[str, int]:
    """Byte-level files write printable bytes as themselves, others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class TokenIds:
    """Encodes texts; a special token written out in a text gets its own id, as in ``tokenizers``."""

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        special = {token.content: number
                   for number, token in tokenizer.get_added_tokens_decoder().items()}
        byte_of = _byte_of_character()
        ranks = {bytes(byte_of[c] for c in token): number
                 for token, number in tokenizer.get_vocab().items() if token not in special}
        self._encoding = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN,
                                           mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of ``text`` as little-endian unsigned 32-bit numbers; none for null."""
        return np.array(self._encoding.encode(text, allowed_special="all") if text else [], "<u4")

    def count(self, text: str | None) -> int:
        return len(self._encoding.encode(text, allowed_special="all")) if text else 0


@lru_cache(maxsize=2)
def token_ids(path: str) -> TokenIds:
    """One encoder per worker process and tokenizer file."""
    return TokenIds(path)
