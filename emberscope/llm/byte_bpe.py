"""Token ids of a byte-level BPE tokenizer, read from its file of merge ranks."""

from __future__ import annotations

import base64
import os
import re
from functools import cache

import numpy as np
import tiktoken

PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space as the pattern above sees it. The pattern can't take very long runs, so they are cut out before.
LONG_SPACE = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{10000,}")
END_OF_TEXT = "<|endoftext|>"  # its id follows the ranks


def tokenizer_file(name: str = "byte_bpe_50k.tiktoken", folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@cache
def _encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PIECES, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: len(ranks)})


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids. The end-of-text string in a text stands for its own id."""

    def __init__(self, path: str):
        self.encoding = _encoding(path)

    def ids(self, text: str) -> list[int]:
        first, *others = text.split(END_OF_TEXT)
        ids = self._ordinary(first)
        for part in others:
            ids += [self.encoding.eot_token, *self._ordinary(part)]
        return ids

    def _ordinary(self, text: str) -> list[int]:
        ids, at = [], 0
        for run in LONG_SPACE.finditer(text) if len(text) >= 10_000 else ():
            # All white space before a word is one piece, but for its last character, which goes with the word.
            end = run.end() - (run.end() < len(text))
            ids += self.encoding.encode_ordinary(text[at:run.start()])
            ids += self.encoding._encode_single_piece(text[run.start():end])
            at = end
        return ids + self.encoding.encode_ordinary(text[at:])

    def encode(self, text: str) -> bytes:
        return np.array(self.ids(text), dtype="<u4").tobytes()


@cache
def encoder(path: str) -> TextEncoder:
    return TextEncoder(path)
