"""Plain words of a UTF-8 text, for operators that read texts in Python tasks."""

from __future__ import annotations

import pyarrow as pa

# Digits, a-z and every byte of a non-ASCII character stay; all else separates words.
_KEEP = bytes(b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))


def plain_words(text: bytes | None) -> list[bytes]:
    """Words of digits, letters and non-ASCII characters, with A-Z lower-cased."""
    return (text or b"").lower().translate(_KEEP).split()


def texts_of(column: pa.Array):
    """The values of a binary column one at a time; null stays ``None``."""
    return (value.as_py() for value in column)
