"""Exact arithmetic on aggregated integers.

Means are computed from an exact 64-bit integer sum and a count, and divided
once at the end, so no precision is lost while summing.  The operations here
run on aggregated rows (one per group), so exact decimal arithmetic is cheap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def mean(total: Column, count: Column) -> Column:
    """``total / count`` as double; NULL when count is 0 or NULL."""
    return F.try_divide(total.cast("double"), count.cast("double"))


def floor_div(numerator: Column, denominator: Column) -> Column:
    """Integer division rounding toward negative infinity (denominator > 0), in decimal(38,0)."""
    n = numerator.cast(_WIDE)
    d = denominator.cast(_WIDE)
    return ((n - F.pmod(n, d)) / d).cast(_WIDE)


def mean_half_up(total: Column, count: Column, digits: int = 3) -> Column:
    """``floor(m * 10^digits + 0.5) / 10^digits`` for the exact mean ``m = total / count``.

    Halves go toward positive infinity: -0.0625 gives -0.062 and 1.3335 gives
    1.334.  The rounding step is exact integer arithmetic on
    ``(2 * 10^digits * total + count) / (2 * count)``, so no binary
    floating-point error can move a value across a rounding boundary.
    """
    scale = 10 ** digits
    numerator = total.cast(_WIDE) * F.lit(2 * scale) + count.cast(_WIDE)
    rounded = floor_div(numerator, count.cast(_WIDE) * F.lit(2))
    return F.when(count > 0, rounded.cast("double") / F.lit(float(scale)))


def approx_distinct(col: Column, lg_config_k: int = 14) -> Column:
    """Estimated number of distinct non-NULL values, as double, from a DataSketches HLL sketch.

    The sketch counts exactly while few values are seen and switches to a
    fixed-size register array (2^lg_config_k registers; relative standard
    error about 1.04 / sqrt(2^lg_config_k), 0.8% at 14).  Per-task sketches
    are small binary buffers merged after the shuffle, so a group of any
    size costs one sketch per task.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_config_k)).cast("double")
