"""Native Column expressions for the text rules of the roster.

Everything here compiles to JVM expressions (regexp_replace, lower, when, ...), so it stays
inside whole-stage codegen. Spark's ``trim`` only removes spaces; the roster needs the
Unicode whitespace set (newlines, tabs, NBSP, the separators \\x1c-\\x1f, ...), so ``strip``
uses an explicit character class. The same patterns are valid in Java regex and in RE2,
which lets the DuckDB reference SQL reuse them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitefit import config

# Characters that count as whitespace for stripping: every character Python's
# str.isspace() accepts, which includes the file/group/record/unit separators \x1c-\x1f.
WHITESPACE_CLASS = (
    r"\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
)
STRIP_PATTERN = rf"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+\z"
TRAILING_SLASHES = r"/+\z"
# Line breaks plus runs of exactly two spaces, the split points of clean page text.
LINE_BREAKS = r"\n\r\x0b\x0c\x1c-\x1e\x85\x{2028}\x{2029}"
CLEAN_TEXT_SPLIT = rf"[{LINE_BREAKS}]| {{2}}"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove leading and trailing Unicode whitespace (newlines included)."""
    return F.regexp_replace(col_of(c), STRIP_PATTERN, "")


def url_key(c: str | Column) -> Column:
    """Normalized site key: stripped, then every trailing '/' removed. Case is kept."""
    return F.regexp_replace(strip(c), TRAILING_SLASHES, "")


def normalize_whitespace(c: str | Column) -> Column:
    """Split on line breaks and double spaces, strip the pieces, drop empty ones, join with newlines."""
    pieces = F.transform(F.split(col_of(c), CLEAN_TEXT_SPLIT), lambda p: strip(p))
    return F.array_join(F.filter(pieces, lambda p: p != F.lit("")), "\n")


def in_set(c: Column, values: Iterable[str]) -> Column:
    """Null-free membership: false (never null) when ``c`` is null."""
    values = list(values)
    if not values:
        return F.lit(False)
    return F.coalesce(c.isin(values), F.lit(False))


def is_pending(label: str | Column = "label") -> Column:
    """A label still to be analysed: null, exactly 'N/A', or a blank / error / null-token spelling."""
    lab = col_of(label)
    norm = F.lower(strip(lab))
    return lab.isNull() | (lab == F.lit("N/A")) | in_set(norm, config.PENDING_TOKENS)


def is_crawlable(url: str | Column = "url") -> Column:
    """A URL the crawler will try: non-null and containing 'http' anywhere, case-sensitively."""
    u = col_of(url)
    return F.coalesce(u.contains("http"), F.lit(False))


def is_legacy_grade(label: str | Column = "label",
                    grades: Iterable[str] = config.LEGACY_GRADES) -> Column:
    """A manual grade from old spreadsheets (compared stripped and lower-cased)."""
    return in_set(F.lower(strip(col_of(label))), grades)


def scrub_label(label: str | Column = "label",
                grades: Iterable[str] = config.LEGACY_GRADES) -> Column:
    """Null a legacy grade, keep every other value byte for byte."""
    lab = col_of(label)
    return F.when(is_legacy_grade(lab, grades), F.lit(None).cast("string")).otherwise(lab)


def is_high_fit(label: str | Column = "label") -> Column:
    return in_set(col_of(label), config.HIGH_FIT_LABELS)


def parse_label(text: str | Column,
                phrases: tuple[tuple[str, str], ...] = config.LABEL_PHRASES,
                default: str = config.DEFAULT_LABEL) -> Column:
    """Label found in a model response by priority-ordered, case-insensitive phrase search."""
    low = F.lower(col_of(text))
    expr = F.lit(default)
    for phrase, label in reversed(phrases):
        expr = F.when(low.contains(phrase), F.lit(label)).otherwise(expr)
    return expr


def label_defaulted(text: str | Column,
                    phrases: tuple[tuple[str, str], ...] = config.LABEL_PHRASES) -> Column:
    """True when no label phrase occurs in the response."""
    low = F.lower(col_of(text))
    found = F.lit(False)
    for phrase, _ in phrases:
        found = found | low.contains(phrase)
    return ~found


def is_quota_error(error: str | Column = "error",
                   markers: Iterable[str] = config.QUOTA_MARKERS) -> Column:
    """An error text that signals an exhausted model quota."""
    low = F.lower(col_of(error))
    hit = F.lit(False)
    for m in markers:
        hit = hit | low.contains(m)
    return F.coalesce(hit, F.lit(False))


def http_ok(status: str | Column = "http_status", html: str | Column = "html") -> Column:
    """A usable fetch: status 200-299 with a body."""
    s = col_of(status)
    return F.coalesce((s >= 200) & (s <= 299) & col_of(html).isNotNull(), F.lit(False))
