"""Tokenising expressions.

Lines are split the way Java's ``String.split`` splits at a one-character
separator: leading and inner empty tokens are kept, trailing empty tokens are
dropped, an empty string yields one empty token and a string made only of
separators yields none. Spark's own ``split`` keeps trailing empties, so the
trailing run of separators is removed first. Everything stays a JVM-side
expression inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_REGEX_SPECIAL = set("\\^$.|?*+()[]{}")


def regex_quote(sep: str) -> str:
    """Quote a literal separator for Java regular expressions."""
    return "".join("\\" + ch if ch in _REGEX_SPECIAL else ch for ch in sep)


def java_split(col: Column | str, sep: str = " ") -> Column:
    """Split ``col`` at every ``sep``; trailing empty tokens dropped, inner ones kept.

    ``" a  b  "`` gives ``["", "a", "", "b"]``, ``""`` gives ``[""]`` and ``"  "``
    gives ``[]``. A null input stays null (and explodes to no rows).
    """
    if len(sep) != 1:
        raise ValueError("the separator is one character")
    c = F.col(col) if isinstance(col, str) else col
    pat = regex_quote(sep)
    stripped = F.rtrim(c, F.lit(sep))
    return (F.when(c == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, pat, -1)))


def nonempty_tokens(col: Column | str, sep: str = " ") -> Column:
    """Tokens of ``col`` split at ``sep`` with every empty token removed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.filter(F.split(c, regex_quote(sep), -1), lambda t: t != "")


def lower_tokens(col: Column | str, sep: str = " ") -> Column:
    """Full-Unicode lower-cased, non-empty tokens."""
    c = F.col(col) if isinstance(col, str) else col
    return nonempty_tokens(F.lower(c), sep)


def contains_any(col: Column | str, needles: list[str]) -> Column:
    """True where ``col`` contains any of the literal, case-sensitive ``needles``."""
    c = F.col(col) if isinstance(col, str) else col
    cond = F.lit(False)
    for n in needles:
        cond = cond | c.contains(n)
    return cond


# Java's \s: space, tab, newline, vertical tab, form feed, carriage return.
WHITE = "[ \\t\\n\\x0B\\f\\r]"


def is_blank(col: Column | str) -> Column:
    """True for empty or all-white-space strings (false for null)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(f"^{WHITE}*\\z")


def strip_white(col: Column | str) -> Column:
    """Remove surrounding white space, carriage returns and tabs included."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(" \t\n\u000b\f\r"))
