"""Words of long texts, piece by piece."""

from __future__ import annotations

import re
from collections.abc import Iterator

# White space between words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]+"
_SPACE_BYTE = re.compile(rb"[\x20\x09-\x0D]")


def word_pieces(text: bytes, step: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of a UTF-8 text with A-Z lower-cased, in lists of about ``step`` bytes of text.

    A text of any length is read to its end; no word is cut, and only one list is held.
    ``bytes.split`` and ``bytes.lower`` know ASCII alone, which is what ``SPACE`` asks for.
    """
    start = 0
    while start < len(text):
        end = start + step
        if end < len(text):
            gap = _SPACE_BYTE.search(text, end)
            end = gap.start() if gap else len(text)
        yield text[start:end].lower().split()
        start = end
