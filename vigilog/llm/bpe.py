"""Byte-level BPE over whole Arrow batches.

A byte-level vocabulary never merges across the borders that its split pattern
draws, so a text's ids are those of its pre-tokens, end to end.  The split runs
on byte arrays, and each distinct pre-token is encoded once per worker.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex

from vigilog.llm import arrays

LETTER, NUMBER, OTHER, SPACE = range(4)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Class of each code point, as the split pattern's letter, number and space sets see it."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    ranges = ((0, 0xD800), (0xE000, 0x110000))  # all but the surrogates
    for low, high in ranges:
        text = "".join(map(chr, range(low, high)))
        for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\s+", SPACE)):
            for run in regex.finditer(pattern, text):
                kinds[low + run.start():low + run.end()] = kind
    return kinds


def byte_classes(data: np.ndarray) -> np.ndarray:
    """The class of each byte's character."""
    table = _classes()
    kinds = table[:256][data]
    for low, high, more, mask in ((0xC0, 0xE0, 1, 0x1F), (0xE0, 0xF0, 2, 0x0F), (0xF0, 0xF8, 3, 0x07)):
        lead = np.flatnonzero((data >= low) & (data < high))
        if len(lead):
            code = (data[lead] & mask).astype(np.int64)
            for k in range(1, more + 1):
                code = (code << 6) | (data[lead + k] & 0x3F)
            kind = table[code]
            for k in range(more + 1):
                kinds[lead + k] = kind
    return kinds


def pretokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the pre-tokens of all texts.

    The split is that of the pattern ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+|
    ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``: runs of one class; a run takes the space
    before it; the last of several white-space characters before a run stands alone
    or joins it.
    """
    size = len(data)
    if not size:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    kinds = byte_classes(data)
    edge = np.zeros(size + 1, bool)
    edge[offsets] = True
    start = np.empty(size + 1, bool)
    start[0] = start[size] = True
    start[1:size] = kinds[1:] != kinds[:-1]
    start |= edge
    # The last white-space character before a run of another class.
    after = np.flatnonzero(start[1:size] & ~edge[1:size] & (kinds[:-1] == SPACE)) + 1
    last = after - 1
    while (inner := (data[last] & 0xC0) == 0x80).any():
        last = last - inner
    start[last] = True
    start[after[data[last] == 32]] = False
    # Contractions begin at an apostrophe that begins a pre-token.
    mark = np.flatnonzero((data == 39) & start[:size])
    if len(mark):
        padded = np.concatenate([data, np.zeros(3, np.uint8)])
        ends = np.concatenate([edge, np.ones(3, bool)])
        one, two = padded[mark + 1], padded[mark + 2]
        inside = ~ends[mark + 1]
        short = inside & np.isin(one, np.frombuffer(b"stmd", np.uint8))
        long = inside & ~ends[mark + 2] & (
            ((one == 114) | (one == 118)) & (two == 101) | (one == 108) & (two == 108))
        start[mark[short | long] + 1] = False
        start[mark[short] + 2] = True
        start[mark[long] + 3] = True
    bounds = np.flatnonzero(start)
    return bounds[:-1], bounds[1:]


def byte_letters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


def added_tokens(path: str) -> dict[str, int]:
    """The strings that the vocabulary file treats as tokens of their own, with their ids."""
    with open(path, encoding="utf-8") as file:
        return {x["content"]: x["id"] for x in json.load(file)["added_tokens"]}


def pieces(path: str) -> list[bytes]:
    """The bytes of each id of the vocabulary; added tokens are empty."""
    with open(path, encoding="utf-8") as file:
        ids = json.load(file)["model"]["vocab"]
    values = {letter: number for number, letter in enumerate(byte_letters())}
    added = set(added_tokens(path))
    found = [b""] * (max(ids.values()) + 1)
    for piece, number in ids.items():
        if piece not in added:
            found[number] = bytes(values[x] for x in piece)
    return found


class Encoder:
    """Token ids of whole texts by the ``tokenizers`` library, each pre-token encoded once."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self._library = Tokenizer.from_file(path)
        self._added = [x.encode() for x in added_tokens(path)]
        self._letters = dict(enumerate(byte_letters()))
        self._cache = arrays.SpanCache(self.encode_parts)

    def encode_parts(self, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of byte strings without borders between pre-tokens: their counts, and all ids end to end."""
        model, letters = self._library.model, self._letters
        found = [[t.id for t in model.tokenize(x.decode("latin-1").translate(letters))] for x in parts]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return lengths, np.fromiter((i for x in found for i in x), np.uint32, int(lengths.sum()))

    def encode(self, column: pa.Array) -> list[np.ndarray]:
        """The ids of each text; a null text is empty."""
        data, offsets = arrays.flat_texts(column)
        found: list[np.ndarray] = []
        for first, last in arrays.blocks(offsets):
            low = offsets[first]
            part, at = data[low:offsets[last]], offsets[first:last + 1] - low
            starts, ends = pretokens(part, at)
            if not len(starts):
                found += [np.empty(0, np.uint32)] * (last - first)
                continue
            lengths, ids = self._cache.gather(self._cache.slots(part, starts, ends))
            total = np.concatenate([[0], np.cumsum(lengths)])
            cuts = total[np.searchsorted(starts, at)].tolist()
            texts = [ids[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
            raw = part.tobytes()
            if any(x in raw for x in self._added):  # the library splits at these strings first
                for k in range(last - first):
                    text = raw[at[k]:at[k + 1]]
                    if any(x in text for x in self._added):
                        texts[k] = np.array(self._library.encode(
                            text.decode(), add_special_tokens=False).ids, np.uint32)
            found += texts
        return found
