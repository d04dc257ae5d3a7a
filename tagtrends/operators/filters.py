"""Subscription filters: language, keywords, location, and the marker test.

Each returns a Column predicate (``*_predicate``) and a DataFrame operator.
The predicates are plain Catalyst expressions, so on Parquet input the
language and box tests are pushed into the scan, and on streams they run
inside the same whole-stage-codegen span as the projection.

Matching rules:

* language: exact, case-sensitive equality with one listed code; null drops.
* keywords: case-insensitive literal substring of the resolved text.
* boxes: inclusive (west, south, east, north); a null point is outside.
* an empty list drops its criterion.
* ``match="all"``: language AND keyword AND box; ``match="any"``: language AND
  (keyword OR box).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtrends.config import BOXES, HASHTAG, KEYWORDS, LANGUAGES
from tagtrends.functions.text import col_of, contains_marker, resolved_text

Box = tuple[float, float, float, float]


def _any(preds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, preds)


def language_predicate(languages: Sequence[str], lang: str | Column = "lang") -> Column | None:
    if not languages:
        return None
    return col_of(lang).isin(list(languages))


def _caseless(keyword: str) -> bool:
    """ASCII keywords without letters ('#', '@', '$') read the same in any case."""
    return keyword.isascii() and not any(ch.isalpha() for ch in keyword)


def keyword_predicate(keywords: Sequence[str], text: Column | None = None) -> Column | None:
    if not keywords:
        return None
    t = text if text is not None else resolved_text()
    # Lower-casing the whole text only matters for keywords with letters; for
    # the others a plain substring test is the same and avoids a copy per row.
    return _any([t.contains(k) if _caseless(k) else F.lower(t).contains(k.lower()) for k in keywords])


def bbox_predicate(boxes: Sequence[Box], lon: str | Column = "lon", lat: str | Column = "lat") -> Column | None:
    if not boxes:
        return None
    x, y = col_of(lon), col_of(lat)
    return _any([x.between(w, e) & y.between(s, n) for (w, s, e, n) in boxes])


def subscription_predicate(languages: Sequence[str] = LANGUAGES, keywords: Sequence[str] = KEYWORDS,
                           boxes: Sequence[Box] = BOXES, match: str = "all",
                           text: Column | None = None) -> Column | None:
    """One predicate for the whole subscription (None when every list is empty)."""
    lang_p = language_predicate(languages)
    kw_p = keyword_predicate(keywords, text)
    box_p = bbox_predicate(boxes)
    if match == "all":
        parts = [p for p in (lang_p, kw_p, box_p) if p is not None]
    elif match == "any":
        where = [p for p in (kw_p, box_p) if p is not None]
        parts = [p for p in (lang_p, _any(where) if where else None) if p is not None]
    else:
        raise ValueError(f"match must be 'all' or 'any', not {match!r}")
    if not parts:
        return None
    # Unknown parts (null lang, text or point) make the whole test null or false,
    # and ``where`` drops such rows.  The plain conjunction lets Catalyst push the
    # language and box comparisons into the Parquet scan.
    return reduce(lambda a, b: a & b, parts)


@dataclass(frozen=True)
class Subscription:
    """Which posts a job follows; an empty list drops its criterion."""

    languages: Sequence[str] = LANGUAGES
    keywords: Sequence[str] = KEYWORDS
    boxes: Sequence[Box] = BOXES
    match: str = "all"

    def predicate(self, text: Column | None = None) -> Column | None:
        return subscription_predicate(self.languages, self.keywords, self.boxes, self.match, text)


def _keep(df: DataFrame, pred: Column | None) -> DataFrame:
    return df if pred is None else df.where(pred)


def filter_language(posts: DataFrame, languages: Sequence[str] = LANGUAGES) -> DataFrame:
    return _keep(posts, language_predicate(languages))


def filter_keywords(posts: DataFrame, keywords: Sequence[str] = KEYWORDS,
                    text: Column | None = None) -> DataFrame:
    return _keep(posts, keyword_predicate(keywords, text))


def filter_bbox(posts: DataFrame, boxes: Sequence[Box] = BOXES) -> DataFrame:
    return _keep(posts, bbox_predicate(boxes))


def filter_subscription(posts: DataFrame, languages: Sequence[str] = LANGUAGES,
                        keywords: Sequence[str] = KEYWORDS, boxes: Sequence[Box] = BOXES,
                        match: str = "all", text: Column | None = None) -> DataFrame:
    return _keep(posts, subscription_predicate(languages, keywords, boxes, match, text))


def filter_has_marker(posts: DataFrame, markers: Sequence[str] = (HASHTAG,),
                      text: Column | None = None) -> DataFrame:
    """Keep posts whose resolved text contains any of ``markers`` anywhere ('C#' passes)."""
    t = text if text is not None else resolved_text()
    return _keep(posts, _any([contains_marker(t, m) for m in markers]))
