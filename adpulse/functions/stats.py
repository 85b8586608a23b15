"""Pearson correlation and its two-sided p-value as Spark expressions.

The coefficients come from one distributed aggregate (co-moments), so no player
row ever reaches the driver.  The p-value of the t test with ``n - 2`` degrees
of freedom equals the regularised incomplete beta function
``I_x((n - 2) / 2, 1 / 2)`` at ``x = 1 - r^2``; it is evaluated by the
Commons Math library that ships with Spark, through ``try_reflect``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"


def pearson_r(cov: Column, sd_x: Column, sd_y: Column) -> Column:
    """r from a sample covariance and sample standard deviations.

    NULL when a side is constant (zero deviation) or undefined; clamped to
    [-1, 1] against rounding.
    """
    r = F.try_divide(cov, sd_x * sd_y)
    return F.when(r.isNull() | F.isnan(r), F.lit(None).cast("double")).otherwise(
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))
    )


def pearson_p_value(r: Column, n: Column) -> Column:
    """Two-sided p-value of H0: rho = 0; NULL when r is NULL or n < 3."""
    x = (F.lit(1.0) - r * r).cast("double")
    a = ((n - 2) / 2.0).cast("double")
    p = F.call_function("try_reflect", F.lit(_BETA), F.lit("regularizedBeta"), x, a, F.lit(0.5))
    return F.when(r.isNotNull() & (n >= 3), p.cast("double"))


def pearson_r_sql(cov: str, sd_x: str, sd_y: str) -> str:
    """SQL text of :func:`pearson_r` over named columns."""
    q = f"try_divide({cov}, {sd_x} * {sd_y})"
    return f"CASE WHEN {q} IS NULL OR isnan({q}) THEN CAST(NULL AS DOUBLE) ELSE greatest(-1D, least(1D, {q})) END"


def pearson_p_value_sql(r: str, n: str) -> str:
    """SQL text of :func:`pearson_p_value` for an r expression and a count column."""
    beta = f"try_reflect('{_BETA}', 'regularizedBeta', 1D - ({r}) * ({r}), CAST(({n} - 2) / 2D AS DOUBLE), 0.5D)"
    return f"CASE WHEN ({r}) IS NOT NULL AND {n} >= 3 THEN CAST({beta} AS DOUBLE) END"
