"""String column helpers shared by the operators.

Everything here builds native Spark column expressions, so the work stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from a presented API key: every code point that Python's
# str.isspace() accepts (the Unicode White_Space set plus the four ASCII
# information separators U+001C..U+001F). Built from that rule, not typed in.
WHITESPACE_CHARS: str = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())

# A word character for whole-word skill matching: a Unicode letter, digit or underscore.
_WORD_CLASS = r"[\p{L}\p{N}_]"
# A run of characters that are not word characters (splits text into words).
NON_WORD_RUN = r"[^\p{L}\p{N}_]+"
# Backslash pairs from left to right: one that LIKE accepts, one before an ordinary
# character, and a lone one at the end.
_ESCAPES = r"(?s)(\\[%_\\])|\\(.)|(\\)$"


def strip_unicode_whitespace(col: Column) -> Column:
    """Remove every Unicode white-space character from both ends of ``col``.

    Spark's ``trim`` removes only spaces, so ``btrim`` gets the explicit set.
    """
    return F.btrim(col, F.lit(WHITESPACE_CHARS))


def whole_word_pattern(term: str) -> str:
    """Java regex finding ``term`` with no word character directly before or after it.

    Java's ``\\b`` and Python's differ on non-ASCII text, so explicit look-arounds over
    Unicode letters, digits and underscore are used instead.
    """
    return rf"(?<!{_WORD_CLASS})\Q{term}\E(?!{_WORD_CLASS})"


def unix_lines(pattern: str) -> str:
    """Make ``.`` in ``pattern`` match any character but a line feed, as in Python's re."""
    return "(?d)" + pattern


def like_escape(text: str) -> str:
    """Prepare a user text for a LIKE pattern where ``%`` and ``_`` stay wildcards.

    A backslash escapes the next character, as in PostgreSQL; Spark rejects a backslash
    before an ordinary character, so such a pair is reduced to the character itself and
    a trailing lone backslash is matched literally.
    """
    return re.sub(_ESCAPES, r"\1\2\3\3", text)


def like_escape_column(text: Column) -> Column:
    """:func:`like_escape` for a column of texts."""
    return F.regexp_replace(text, _ESCAPES, "$1$2$3$3")


def contains_text(col: Column, text: str | None) -> Column | None:
    """Case-insensitive substring test with live ``%`` and ``_`` wildcards.

    Returns ``None`` for an empty or absent text, meaning "no filter", so callers add
    the predicate only when it is needed.
    """
    if text is None or text == "":
        return None
    return col.ilike("%" + like_escape(text) + "%")
