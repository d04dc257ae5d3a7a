"""Text expressions: the text a post is judged by, and the tag rule.

The rule is deliberately literal: text splits on the ASCII space U+0020 only
(tabs, newlines, no-break and zero-width spaces do not split), and a piece is
a tag when it starts with the marker and has more than two code points, the
marker included.  Case, punctuation and Unicode form are kept, so '#Tag',
'#tag' and '#tag,' are three different tags.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagtrends.config import MIN_TAG_LENGTH


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def resolved_text(text: str | Column = "text", full_text: str | Column = "full_text") -> Column:
    """The extended full text when present, else the short text."""
    return F.coalesce(col_of(full_text), col_of(text))


def contains_marker(text: str | Column, marker: str) -> Column:
    """True when the marker occurs anywhere in the text (null text -> null)."""
    return col_of(text).contains(marker)


def pieces(text: str | Column) -> Column:
    """Split on single spaces, keeping empty pieces ('' -> [''])."""
    # The pattern is a regular expression; a lone space matches itself only.
    return F.split(col_of(text), " ", -1)


def is_tag(piece: str | Column, marker: str, min_length: int = MIN_TAG_LENGTH) -> Column:
    """The tag rule: starts with ``marker`` and has at least ``min_length`` code points."""
    p = col_of(piece)
    return p.startswith(marker) & (F.char_length(p) >= min_length)


def tags_of(text: str | Column, marker: str, min_length: int = MIN_TAG_LENGTH) -> Column:
    """The ordered array of a text's tags, repeats kept."""
    return F.filter(pieces(text), lambda p: is_tag(p, marker, min_length))
