"""Quality ratios: defect rate, DPMO, shares, rounded the way reports need.

Division uses ``try_divide`` so a zero denominator yields null under ANSI
mode instead of failing the job. Rounded figures are computed on exact
decimals first and only then cast to double, so ``201 / 200`` rounds to 1.01.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a double; null when the denominator is 0 or null."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def defect_rate(defects: str | Column, units: str | Column) -> Column:
    """Defects per unit produced; may exceed 1."""
    return safe_ratio(defects, units)


def dpmo(defects: str | Column, units: str | Column) -> Column:
    """Defects per million units, assuming one defect opportunity per unit."""
    return F.try_divide(_col(defects).cast("double") * F.lit(1_000_000.0), _col(units).cast("double"))


def rounded_ratio(numerator: str | Column, denominator: str | Column, places: int, scale: int = 1) -> Column:
    """scale * numerator / denominator rounded half up to ``places`` decimals, as a double.

    The quotient is formed on exact decimals (Spark keeps enough digits for
    integer inputs up to 18 digits), so half-up rounding sees the true value.
    """
    num = _col(numerator).cast("decimal(38,0)")
    if scale != 1:
        num = num * F.lit(scale).cast("decimal(38,0)")
    den = _col(denominator).cast("decimal(38,0)")
    q = F.try_divide(num.cast("decimal(38,18)"), den)
    return F.when(den != 0, F.round(q, places).cast("double"))


def rounded_decimal_share(part: str | Column, total: str | Column, places: int = 2) -> Column:
    """100 * part / total for decimal amounts, rounded half up, as a double."""
    p = _col(part).cast("decimal(38,6)")
    t = _col(total).cast("decimal(38,6)")
    q = F.try_divide(p * F.lit(100).cast("decimal(38,0)"), t)
    return F.when(t != 0, F.round(q, places).cast("double"))


def format_thousands(c: str | Column) -> Column:
    """An integer with comma thousands separators, e.g. 5,190."""
    return F.format_number(_col(c).cast("decimal(38,0)"), 0)


def format_percent(rate: str | Column, places: int = 2) -> Column:
    """rate * 100 with ``places`` decimals (half to even from the exact double) and a % sign."""
    r = _col(rate).cast("double") * F.lit(100.0)
    steps = float(10**places)
    below = F.floor(r * steps)
    # Which side of the midpoint the double lies on. Its leading and trailing bits are scaled apart, so that nothing is rounded.
    leading = r.cast("float").cast("double")
    side = (leading * (2 * steps) - (2 * below + 1)) + (r - leading) * (2 * steps)
    rounded = below + F.when((side > 0) | ((side == 0) & (below % 2 != 0)), 1).otherwise(0)
    shown = (rounded.cast("decimal(30,0)") / F.lit(10**places).cast("decimal(7,0)")).cast(f"decimal(38,{places})")
    return F.concat(shown.cast("string"), F.lit("%"))
