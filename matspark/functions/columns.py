"""Column expressions shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_ref(name: str) -> Column:
    """A column by exact name, quoting dots and other special characters."""
    return F.col("`" + name.replace("`", "``") + "`")


def nan_to_null(c: Column | str) -> Column:
    """NULL for NaN, the value otherwise: NaN counts as missing everywhere."""
    c = col_ref(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def normalize_zero(c: Column) -> Column:
    """Turn -0.0 into 0.0 so that equal values hash alike."""
    return c + F.lit(0.0)


def skew_from_moments(n: Column, m2: Column, g1: Column) -> Column:
    """Bias-corrected sample skewness from n, the population variance and g1.

    ``g1`` is the population skewness m3 / m2**1.5. The correction is
    sqrt(n(n-1)) / (n-2). Columns whose sum of squared deviations or absolute
    sum of cubed deviations is below 1e-14 are treated as constant and get
    skew 0; fewer than three values give NULL.
    """
    nd = n.cast("double")
    ss = nd * m2
    sc = F.abs(nd * g1 * F.pow(m2, 1.5))
    corrected = g1 * F.sqrt(nd * (nd - 1.0)) / (nd - 2.0)
    return (
        F.when(n < 3, F.lit(None).cast("double"))
        .when((ss < 1e-14) | g1.isNull() | F.isnan(g1) | (sc < 1e-14), F.lit(0.0))
        .otherwise(corrected)
    )
