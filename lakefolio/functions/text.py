"""White-space handling for extracted document text.

Spark's ``trim`` removes spaces only and its ``\\s`` is ASCII, while the page
text carries no-break spaces and other Unicode white space. These helpers use
the Unicode white-space class plus the separators U+001C..U+001F.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space plus the information separators U+001C..U+001F (Java regex).
WS_CLASS = r"[\s\x1c-\x1f]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unicode_strip(c: str | Column) -> Column:
    """Strip Unicode white space (and U+001C..U+001F) from both ends; NULL stays NULL."""
    return F.regexp_replace(_col(c), rf"(?U)^{WS_CLASS}+|{WS_CLASS}+$", "")


def normalize_whitespace(c: str | Column) -> Column:
    """Canonicalize page text, in order: NULL to ''; U+00A0 to space; CRLF and CR to LF;
    runs of spaces and tabs to one space; three or more LF to two; strip both ends."""
    t = F.coalesce(_col(c), F.lit(""))
    t = F.regexp_replace(t, "\u00a0", " ")
    t = F.regexp_replace(t, "\r\n|\r", "\n")
    t = F.regexp_replace(t, "[ \t]+", " ")
    t = F.regexp_replace(t, "\n{3,}", "\n\n")
    return unicode_strip(t)


def first_line(c: str | Column) -> Column:
    """Text up to its first line feed (all of it if none); NULL stays NULL."""
    return F.substring_index(_col(c), "\n", 1)
