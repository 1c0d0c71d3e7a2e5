"""Reading byte-level vocabulary files, with the bytes that each token stands for."""

from __future__ import annotations

import json
import re

import numpy as np
import tiktoken

#: How byte-level vocabularies of this kind cut a text before they merge bytes: white space before a word leaves its last character to the word.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s"""
_SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Very long white space before a word, up to its last character, which the encoder's search for a match cannot take back.
_LONG_SPACE = re.compile(f"[{_SPACES}]{{10000,}}(?=[{_SPACES}][^{_SPACES}])")


def encode_whole(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Ids of a text of any length; the encoding's added marks count as tokens."""
    if len(text) <= 10_000:
        return encoding.encode(text, allowed_special="all")
    ids, at = [], 0
    for space in _LONG_SPACE.finditer(text):
        for part in (text[at : space.start()], space.group()):
            ids += encoding.encode(part, allowed_special="all")
        at = space.end()
    return ids + encoding.encode(text[at:], allowed_special="all")


def byte_letters() -> dict[str, int]:
    """Byte-level vocabularies spell printable Latin-1 bytes as themselves and the others as the letters from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(others)}


def byte_encoding(path: str, marks: tuple[str, ...] = ()) -> tuple[tiktoken.Encoding, np.ndarray]:
    """An encoder for the vocabulary of the file, whose ids must be in merge order, and the number of bytes of each id.

    ``marks`` are further tokens, numbered from the file's highest id on. The
    file's own special tokens are left out, so their strings are ordinary text.
    """
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    letters, special = byte_letters(), {t["content"]: t["id"] for t in model["added_tokens"]}
    ranks = {bytes(map(letters.get, t)): i for t, i in model["model"]["vocab"].items() if t not in special}
    free = 1 + max(*ranks.values(), *special.values(), 0)
    added = {mark: free + k for k, mark in enumerate(marks)}
    lengths = np.zeros(free + len(marks), np.int64)
    lengths[[*ranks.values()]] = [*map(len, ranks)]
    lengths[free:] = [len(m.encode()) for m in marks]
    return tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=added), lengths
