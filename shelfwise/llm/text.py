"""Word splitting shared by the text operators.

Texts are handled as UTF-8 bytes: both word definitions cut only at ASCII
characters, and bytes of longer characters are never ASCII, so splitting bytes
gives the same words as splitting characters, several times faster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _lower(code: int) -> int:
    return code + 32 if 0x41 <= code <= 0x5A else code


def _is_separator(code: int) -> bool:
    """ASCII characters other than letters and digits."""
    return code < 0x80 and not chr(code).isalnum()


LOWER = bytes(_lower(c) for c in range(256))
LOWER_ALNUM = bytes(0x20 if _is_separator(c) else _lower(c) for c in range(256))


def alnum_words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and any non-ASCII characters."""
    return text.translate(LOWER_ALNUM).split() if text else []


def spaced_words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of characters other than ASCII white space."""
    return text.translate(LOWER).split() if text else []


def utf8(column: str | Column) -> Column:
    """The text as bytes, which Python tasks receive without decoding."""
    return (F.col(column) if isinstance(column, str) else column).cast("binary")


def free_name(df: DataFrame, base: str) -> str:
    """A column name starting with ``base`` that ``df`` does not use yet."""
    taken = {c.lower() for c in df.columns}
    name = base
    while name.lower() in taken:
        name += "_"
    return name
