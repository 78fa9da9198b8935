"""Long texts in slices that end between words, so that one is never held as a list of all its words."""

from __future__ import annotations

import re
from collections.abc import Iterator

#: Bytes after which a slice ends at the next gap.
SLICE = 1 << 21
WHITE_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def word_slices(data: bytes, gap: re.Pattern[bytes] = WHITE_SPACE, size: int | None = None) -> Iterator[bytes]:
    """``data`` in order, cut only where ``gap`` matches. A word longer than a slice stays whole."""
    size, at = size or SLICE, 0
    while at < len(data):
        found = gap.search(data, at + size)
        end = found.start() if found else len(data)
        yield data[at:end]
        at = end
