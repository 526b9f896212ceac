"""Terms of whole texts, split at everything but letters (and digits, if wanted)."""

from __future__ import annotations

import string


def _folding(kept: str) -> bytes:
    """Table over the bytes of UTF-8: A-Z in lower case, ASCII characters not in ``kept`` blank."""
    kept_bytes = set(kept.encode())
    return bytes(ord(chr(b).lower()) if b in kept_bytes else b if b > 0x7F else 0x20 for b in range(256))


LETTERS = _folding(string.ascii_letters)
LETTERS_AND_DIGITS = _folding(string.ascii_letters + string.digits)


def terms(text: bytes | None, folding: bytes) -> list[bytes]:
    """Terms of a text in UTF-8, in order. Characters beyond ASCII belong to terms and keep their case."""
    return text.translate(folding).split() if text else []
