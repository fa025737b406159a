"""Parameterised 32-bit key fingerprint as a native column expression.

For a string the hash ``h`` starts at 0 and folds every UTF-16 code unit ``u``
as ``h = 31*h + u`` modulo 2^32 (Java's ``String.hashCode``). Then
``m = h * factor`` modulo 2^32 and the fingerprint is ``(m >>> 16) | m`` read
as a signed 32-bit integer. Everything is BIGINT arithmetic kept below 2^63, so
it is safe under ANSI overflow checks; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_MOD = 1 << 32


def java_string_hash(col: Column | str) -> Column:
    """Java ``String.hashCode`` as an unsigned value in [0, 2^32)."""
    c = F.col(col) if isinstance(col, str) else col
    hx = F.hex(F.encode(c, "UTF-16BE"))
    n = F.length(hx)
    fold = F.aggregate(
        F.sequence(F.lit(1), n, F.lit(4)),
        F.lit(0).cast("bigint"),
        lambda h, i: F.pmod(h * 31 + F.conv(F.substring(hx, i, 4), 16, 10).cast("bigint"), F.lit(_MOD)),
    )
    return F.when(c.isNull(), None).when(n == 0, F.lit(0).cast("bigint")).otherwise(fold)


def fingerprint(col: Column | str, factor: int = 3) -> Column:
    """Signed 32-bit fingerprint ``((h*factor mod 2^32) >>> 16) | (h*factor mod 2^32)``."""
    f = factor % _MOD
    lo, hi = f & 0xFFFF, f >> 16
    h = java_string_hash(col)
    m = F.pmod(h * lo + F.pmod(h * hi, F.lit(_MOD)) * 65536, F.lit(_MOD))
    v = F.shiftright(m, 16).bitwiseOR(m)
    return F.when(v >= (1 << 31), v - _MOD).otherwise(v).cast("bigint")


def register_fingerprint(spark: SparkSession, name: str = "key_fingerprint") -> str:
    """Make ``name(s, factor)`` callable from SQL as a native SQL function."""
    hx = "hex(encode(s, 'UTF-16BE'))"
    h = (f"CASE WHEN s IS NULL THEN NULL WHEN length({hx}) = 0 THEN CAST(0 AS BIGINT) ELSE "
         f"aggregate(sequence(1, length({hx}), 4), CAST(0 AS BIGINT), "
         f"(acc, i) -> pmod(acc * 31 + CAST(conv(substring({hx}, i, 4), 16, 10) AS BIGINT), 4294967296)) END")
    f = f"pmod(CAST(factor AS BIGINT), 4294967296)"
    m = f"pmod(({h}) * ({f} & 65535) + pmod(({h}) * shiftright({f}, 16), 4294967296) * 65536, 4294967296)"
    v = f"(shiftright({m}, 16) | {m})"
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING, factor INT) RETURNS BIGINT "
        f"RETURN CASE WHEN {v} >= 2147483648 THEN {v} - 4294967296 ELSE {v} END"
    )
    return name
