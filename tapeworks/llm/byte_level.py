"""The letters that byte-level vocabularies write bytes with."""

from __future__ import annotations


def byte_letters() -> list[str]:
    """The letter of each byte: printable Latin-1 characters stand for themselves, the others for U+0100 onwards."""
    letters, spare = [], iter(range(0x100, 0x200))
    for byte in range(256):
        printable = 0x21 <= byte <= 0x7E or 0xA1 <= byte <= 0xAC or 0xAE <= byte
        letters.append(chr(byte) if printable else chr(next(spare)))
    return letters
