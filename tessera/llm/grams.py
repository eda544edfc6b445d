"""Words of many texts as arrays of 64-bit hashes, straight from their bytes.

A batch of texts is one array of bytes.  A word's hash adds up a random number for each
byte times a factor for the byte's place in the word, so no word is cut out and texts of any
length are read in steps.  Two different words share a hash with a chance of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLANKS = b" \t\n\v\f\r"
STEP = 1 << 20  # bytes looked at together
_PLACES = 1 << 14  # bytes this far apart in one word share a factor

_random = np.random.default_rng(64)
_CODES = _random.integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_CODES[65:91] = _CODES[97:123]  # A-Z count as a-z
_FACTORS = _random.integers(1, 1 << 63, _PLACES, np.uint64) * np.uint64(2) + np.uint64(1)


class Words(NamedTuple):
    start: np.ndarray  # first byte of each word
    hash: np.ndarray
    piece: np.ndarray  # equal for two words exactly if no text and no piece ends between them


def mix(hashes: np.ndarray, salt: int = 0) -> np.ndarray:
    """Hashes scrambled, so that any of their bits may serve as a smaller hash."""
    hashes = (hashes ^ np.uint64(salt)) * np.uint64(0x9E3779B97F4A7C15)
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ hashes >> np.uint64(32)


def text_batches(texts: pa.Array, size: int = 4 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, text borders) of runs of texts with at most ``size`` bytes, or one longer text.

    ``texts`` is binary; null counts as empty.
    """
    width = np.int64 if pa.types.is_large_binary(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def find_words(data: np.ndarray, borders: np.ndarray, blanks: bytes = BLANKS, breaks: bytes = b"") -> Words:
    """The words of texts that lie one after the other in ``data``: runs of bytes other than ``blanks`` and ``breaks``.

    ``breaks`` end a piece of text, ``blanks`` don't.
    """
    kinds = np.zeros(256, np.uint8)
    kinds[list(blanks)], kinds[list(breaks)] = 1, 2
    codes = np.where(kinds == 0, _CODES, np.uint64(0))
    starts, hashes, pieces = [np.empty(0, np.int64)], [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    last, inside, broken = 0, False, 0
    for low in range(0, len(data), STEP):
        part = data[low : low + STEP]
        kind = kinds[part]
        letter = kind == 0
        begin = letter.copy()
        begin[1:] &= ~letter[:-1]
        begin[0] &= not inside
        edges = borders[np.searchsorted(borders, low) : np.searchsorted(borders, low + len(part))] - low
        begin[edges] = letter[edges]
        at = np.flatnonzero(begin)
        # What comes before the first start still belongs to the last word of the step before.
        cuts = np.concatenate([[0], at]) if not len(at) or at[0] else at
        origin = np.concatenate([[last - low], at]) if len(cuts) > len(at) else at
        place = np.arange(len(part)) - np.repeat(origin, np.diff(cuts, append=len(part)))
        sums = np.add.reduceat(codes[part] * _FACTORS[place & _PLACES - 1], cuts)
        if len(cuts) > len(at):
            if len(hashes[-1]):
                hashes[-1][-1:] += sums[:1]
            sums = sums[1:]
        stops = np.flatnonzero(kind == 2)
        if len(at):
            starts.append(at + low)
            hashes.append(sums)
            pieces.append(broken + np.searchsorted(stops, at))
            last = int(at[-1]) + low
        broken += len(stops)
        inside = bool(letter[-1])
    start = np.concatenate(starts)
    return Words(start, mix(np.concatenate(hashes)), np.concatenate(pieces) + np.searchsorted(borders, start, "right"))
