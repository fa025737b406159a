"""Strict number parsing and exact means.

Parsing checks the text's shape with a regular expression before casting, so
``' 12'`` or ``'1.5'`` are rejected where an integer is required instead of
being trimmed or truncated by a lenient cast, and out-of-range values are
caught by ``try_cast``. All checks are native expressions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER, DECIMAL = "-?[0-9]+", "[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?"
INTEGER_TEXT, DECIMAL_TEXT = f"^{INTEGER}\\z", f"^{DECIMAL}\\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_int(col: Column | str) -> Column:
    """An optional minus and digits fitting a 32-bit integer, else null."""
    c = _c(col)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("int"))


def parse_long(col: Column | str) -> Column:
    """An optional minus and digits fitting a 64-bit integer, else null."""
    c = _c(col)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("bigint"))


def parse_decimal(col: Column | str, to: str = "double") -> Column:
    """Optional sign, digits, optional fraction, optional exponent; else null."""
    c = _c(col)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast(to))


# A double is summed in parts by magnitude, so that no sum depends on how rows are spread over
# partitions or on the order in which partial sums are merged.
_UNIT = 22


def exact_parts(col: Column | str) -> dict[str, Column]:
    """A double as three summands that can be added up, in aggregates and windows, without rounding.

    ``coarse`` holds it to six decimal places (up to 10^20), ``fine`` what that rounding
    left over, in whole units of 10^-22. ``rest`` is a plain double for what neither can hold: larger values,
    infinities, NaN and digits behind the 22nd place; it is 0 for all others. All are null for a null.
    """
    c = _c(col).cast("double")
    coarse, exact = c.try_cast("decimal(26,6)"), c.try_cast(f"decimal(35,{_UNIT})")
    # Shifted in two steps, as a decimal type has no room for all places of both factors.
    left = (exact - coarse.try_cast(f"decimal(35,{_UNIT})")).cast(f"decimal({_UNIT},{_UNIT})")
    fine = ((left * F.lit(10**11)).cast("decimal(18,11)") * F.lit(10**11)).cast("decimal(18,0)")
    rest = F.when(coarse.isNull(), c).when(exact.cast("double") != c, c - exact.cast("double")).otherwise(F.when(c.isNotNull(), 0.0))
    some = c.isNotNull()
    # Most values have few places and need one short conversion, which is many times faster.
    short = (F.abs(c) < 1e9) & (F.rint(c * 1e6) / 1e6 == c)
    return {"coarse": F.when(short, c.try_cast("decimal(15,6)").cast("decimal(26,6)")).when(some, F.coalesce(coarse, F.lit(0).cast("decimal(26,6)"))),
            "fine": F.when(short, F.lit(0).cast("decimal(18,0)")).when(some, F.coalesce(fine, F.lit(0).cast("decimal(18,0)"))),
            "rest": F.when(short, 0.0).otherwise(rest)}


def parts_value(parts: Mapping[str, Column]) -> Column:
    """The double that (sums of) ``exact_parts`` stand for."""
    return parts["coarse"].cast("double") + parts["fine"].cast("double") / F.lit(10.0**_UNIT) + parts["rest"]


def same_value(a: Mapping[str, Column], b: Mapping[str, Column]) -> Column:
    """Whether two (sums of) ``exact_parts`` stand for the same number, compared without rounding."""
    coarse, fine = (a["coarse"] - b["coarse"]).cast("decimal(38,6)"), (a["fine"] - b["fine"]).cast("decimal(38,0)")
    per_step = F.lit(10 ** (_UNIT - 6))
    steps = ((fine - fine % per_step) / per_step).cast("decimal(38,6)") / F.lit(10**6)
    return F.when(fine == 0, coarse == 0).otherwise((fine % per_step == 0) & (coarse + steps == 0)) & (a["rest"] == b["rest"])


def exact_sum(col: Column | str) -> Column:
    """Sum of non-null values as a double, for every double."""
    return parts_value({k: F.sum(p) for k, p in exact_parts(col).items()})


def exact_mean(col: Column | str) -> Column:
    """Mean of the non-null values from their ``exact_sum``; null when there are none."""
    return F.try_divide(exact_sum(col), F.count(_c(col)).cast("double"))


def java_text(col: Column | str) -> Column:
    """A number as Java's ``toString`` writes it (``30.1``, ``85.0``, ``1.0E-4``); null as ``null``."""
    return F.coalesce(_c(col).cast("string"), F.lit("null"))
