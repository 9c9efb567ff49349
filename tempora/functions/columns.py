"""Column expressions shared by the operators. All are JVM-side built-ins except ``fold_text``."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, DoubleType, StringType

INF = float("inf")


def nan_to_null(c: Column | str) -> Column:
    """Doubles arrive with NaN; the library represents a missing value as NULL."""
    c = F.col(c) if isinstance(c, str) else c
    c = c.cast("double")
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def is_finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(INF))


def finite_or_zero(c: Column) -> Column:
    return F.when(is_finite(c), c).otherwise(F.lit(0.0))


def positive_part(c: Column) -> Column:
    """max(0, x), with NULL and non-finite values counting 0."""
    return F.greatest(F.lit(0.0), finite_or_zero(c))


@pandas_udf(StringType())
def fold_text(s: pd.Series) -> pd.Series:
    """Canonical text key: Unicode NFC, all white space removed, case folded.

    Spark has no Unicode normaliser, so this runs on Arrow batches in the Python worker, once for
    each distinct text of a batch.
    """
    codes, texts = pd.factorize(s, use_na_sentinel=True)
    folded = pd.Series(texts, dtype=object).str.normalize("NFC").str.replace(r"\s+", "", regex=True).str.casefold()
    return folded.reindex(codes).where(codes >= 0, None).reset_index(drop=True)


def ts_at_midnight(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("timestamp_ntz")


def add_steps(ts: Column, unit: str, amount: Column) -> Column:
    """ts + amount units (unit one of MINUTE, HOUR, DAY), keeping TIMESTAMP_NTZ."""
    return F.timestamp_add(unit, amount, ts)


def short_number(c: Column) -> Column:
    """Two-decimal label with K from a thousand and M from a million."""
    a = F.abs(c)
    scaled = (
        F.when(a >= 1e6, c / 1e6).when(a >= 1e3, c / 1e3).otherwise(c)
    )
    suffix = F.when(a >= 1e6, F.lit("M")).when(a >= 1e3, F.lit("K")).otherwise(F.lit(""))
    return F.when(
        c.isNotNull(), F.concat(F.format_string("%.2f", F.bround(scaled, 2)), suffix)
    )


def normal_quantile(p: Column) -> Column:
    """Inverse standard normal CDF (Acklam's rational approximation, relative error < 1.2e-9)."""
    # coefficients of the central and tail rational approximations
    a = [-3.969683028665376e01, 2.209460984245205e02, -2.759285104469687e02,
         1.383577518672690e02, -3.066479806614716e01, 2.506628277459239e00]
    b = [-5.447609879822406e01, 1.615858368580409e02, -1.556989798598866e02,
         6.680131188771972e01, -1.328068155288572e01]
    c = [-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e00,
         -2.549732539343734e00, 4.374664141464968e00, 2.938163982698783e00]
    d = [7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e00,
         3.754408661907416e00]
    p_low = 0.02425

    def poly(coefs, x):
        out = F.lit(coefs[0])
        for k in coefs[1:]:
            out = out * x + F.lit(k)
        return out

    q = p - 0.5
    r = q * q
    central = poly(a, r) * q / (poly(b, r) * r + 1.0)
    ql = F.sqrt(-2.0 * F.log(p))
    lower = poly(c, ql) / (poly(d, ql) * ql + 1.0)
    qu = F.sqrt(-2.0 * F.log(1.0 - p))
    upper = -poly(c, qu) / (poly(d, qu) * qu + 1.0)
    return F.when(p < p_low, lower).when(p > 1 - p_low, upper).otherwise(central)


def normal_quantile_py(p: float) -> float:
    from statistics import NormalDist

    return NormalDist().inv_cdf(p)


Z_975 = normal_quantile_py(0.975)
TWO_PI = 2.0 * math.pi
