"""Exact rounding on integer columns.

Scores are carried as integers (thousandths, ten-thousandths or microseconds) so that rounding a ratio
"half away from zero" is exact and does not depend on how a double prints or on the engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def idiv(num: Column, den: Column) -> Column:
    """Integer division truncating toward zero (SQL ``div``)."""
    return F.call_function("div", num.cast("long"), den.cast("long"))


def div_round(num: Column, den: Column | int) -> Column:
    """``num / den`` rounded to the nearest integer, halves away from zero; ``den`` must be > 0."""
    den_c = den if isinstance(den, Column) else F.lit(int(den))
    num_l = num.cast("long")
    mag = idiv(F.abs(num_l) * 2 + den_c, den_c * 2)
    return F.when(num_l < 0, -mag).otherwise(mag)


def scaled(value: Column, scale: int) -> Column:
    """An integer count of ``1/scale`` units as a double, e.g. 822 thousandths -> 0.822."""
    return value.cast("double") / F.lit(float(scale))
