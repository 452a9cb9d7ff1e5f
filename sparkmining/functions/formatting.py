"""Number-to-text expressions with fixed, locale-free output."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def half_up_thousandths(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` rounded half up to exactly three decimals.

    Works on the exact integer ratio, so 17/16 gives ``1.063`` and 3/2 ``1.500``
    with no floating-point or locale effects. Both inputs are non-negative
    integers and the denominator is positive.
    """
    n = _col(numerator).cast("long")
    d = _col(denominator).cast("long")
    thousandths = F.floor((F.lit(2000) * n + d) / (F.lit(2) * d)).cast("long")
    whole = F.floor(thousandths / 1000).cast("long")
    frac = F.lpad((thousandths % 1000).cast("string"), 3, "0")
    return F.concat(whole.cast("string"), F.lit("."), frac)


def plain_decimal(c: Column | str) -> Column:
    """Shortest round-trip decimal text of a double, in plain notation.

    Spark renders doubles as Java does (``8.0``, ``1.0E7``, ``2.5E-4``); this
    keeps the digits and rewrites any exponent form positionally, so 1e7 gives
    ``10000000.0`` and 2.5e-4 gives ``0.00025``. At least one digit follows the
    point.
    """
    s = _col(c).cast("string")
    neg = s.startswith("-")
    body = F.when(neg, s.substr(F.lit(2), F.length(s))).otherwise(s)
    mant = F.substring_index(body, "E", 1)
    exp = F.substring_index(body, "E", -1).cast("int")
    int_part = F.substring_index(mant, ".", 1)
    frac_part = F.substring_index(mant, ".", -1)
    digits = F.concat(int_part, frac_part)
    # Position of the decimal point inside ``digits`` after applying the exponent.
    point = F.length(int_part) + exp
    padded = F.concat(digits, F.expr("repeat('0', 400)"))
    left = F.when(point > 0, padded.substr(F.lit(1), point)).otherwise(F.lit("0"))
    right_raw = F.when(
        point >= 0, F.substring(digits, 1, 100000).substr(point + 1, F.lit(100000))
    ).otherwise(F.concat(F.expr("repeat('0', 400)").substr(F.lit(1), -point), digits))
    right = F.regexp_replace(right_raw, r"0+\z", "")
    plain = F.concat(left, F.lit("."), F.when(right == "", F.lit("0")).otherwise(right))
    signed = F.when(neg, F.concat(F.lit("-"), plain)).otherwise(plain)
    special = s.isin("NaN", "Infinity", "-Infinity")
    return F.when(s.isNull(), None).when(~s.contains("E") | special, s).otherwise(signed)
