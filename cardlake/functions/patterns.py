"""Search-term patterns: SQL-style wildcards with backslash escapes.

A term T is searched as the pattern ``'%' + T + '%'`` matched case-insensitively.
``%`` matches any run of characters (newlines included), ``_`` exactly one,
and a backslash makes the next character literal: ``\\b`` means ``b`` and a
trailing backslash makes the closing ``%`` literal. Spark's LIKE only accepts
a backslash before ``%``, ``_`` or another backslash, so a backslash before
any other character is dropped first; the other escapes are kept as they are.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keeps "\%", "\_" and "\\" as escapes and drops the backslash before any
# other character ("\b" -> "b"); used with the replacement "$1$2".
ESCAPE_REWRITE = r"(?s)(\\[%_\\])|\\(.)"
_ESCAPE_REWRITE_RE = re.compile(ESCAPE_REWRITE)

# One literal run of a rewritten pattern: escaped characters or anything
# that is not a wildcard or a backslash.
LITERAL_RUN = r"((?:\\[%_\\]|[^%_\\])+)"


def contains_pattern_text(term: str) -> str:
    """Return the LIKE pattern for a search term given as a Python string."""
    if term is None:
        raise ValueError("a search term must not be null")
    wrapped = "%" + term + "%"
    return _ESCAPE_REWRITE_RE.sub(lambda m: m.group(1) or m.group(2), wrapped)


def contains_pattern(term: Column) -> Column:
    """Column version of :func:`contains_pattern_text`; a null term gives null."""
    wrapped = F.concat(F.lit("%"), term, F.lit("%"))
    return F.regexp_replace(wrapped, F.lit(ESCAPE_REWRITE), F.lit("$1$2"))


def literal_runs(lowered_pattern: Column) -> Column:
    """The unescaped literal runs between the wildcards of a lower-cased pattern."""
    runs = F.regexp_extract_all(lowered_pattern, F.lit(LITERAL_RUN), F.lit(1))
    return F.transform(runs, lambda r: F.regexp_replace(r, F.lit(r"\\(.)"), F.lit("$1")))


def is_plain_contains(lowered_pattern: Column) -> Column:
    """True when the pattern is ``%literal%`` with no wildcard inside."""
    without_escapes = F.regexp_replace(lowered_pattern, F.lit(r"\\[%_\\]"), F.lit(""))
    wildcards = F.length(without_escapes) - F.length(F.regexp_replace(without_escapes, F.lit("[%_]"), F.lit("")))
    return (wildcards == 2) & without_escapes.startswith("%") & without_escapes.endswith("%")


def folded(value: Column) -> Column:
    """Lower case, letter by letter.

    ``lower`` alone writes a sigma at the end of a word differently and makes
    two characters of a dotted capital I, so both are replaced before.
    """
    return F.lower(F.translate(value, "Σİ", "σi"))


def ngrams(value: Column, n) -> Column:
    """All substrings of ``n`` code points of ``value`` (overlapping); empty when shorter or null.

    One regular-expression pass with a capturing lookahead finds every
    window, so long values cost linear time.
    """
    if isinstance(n, Column):
        regex = F.concat(F.lit("(?s)(?=(.{"), n.cast("string"), F.lit("}))"))
    else:
        regex = F.lit(f"(?s)(?=(.{{{n}}}))")
    return F.coalesce(F.regexp_extract_all(value, regex, F.lit(1)), F.array().cast("array<string>"))


def matches(lowered_value: Column, lowered_pattern: Column, plain: Column | None = None,
            literal: Column | None = None) -> Column:
    """Case-insensitive match of a lower-cased value against a lower-cased pattern.

    ``ILIKE`` is defined as ``LIKE`` over the lower-cased value and pattern,
    so lowering each once and using ``LIKE`` gives the same answer. When the
    pattern is a plain ``%literal%`` the match is a substring test instead of
    a regular expression compiled per row. A null value never matches.
    """
    like = F.coalesce(F.like(lowered_value, lowered_pattern), F.lit(False))
    if plain is None:
        return like
    contains = F.coalesce(lowered_value.contains(literal), F.lit(False))
    return F.when(plain, contains).otherwise(like)
