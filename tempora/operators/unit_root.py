"""Augmented Dickey-Fuller test of series of any length, from cross-products summed over blocks.

Every regression of the test, at any number of lags, follows from one matrix: the sums of products of the
level, the lagged differences, the constant and the target. A long series is cut into blocks that overlap by
the largest lag; each block is one task, and only the matrices meet.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.functions.unitroot import adf_critical, adf_pvalue
from tempora.session import TASK_COLUMN, ship_package, spread_groups

#: Rows of a series in one task.
BLOCK = 1_000_000
#: Rows by which blocks overlap: the largest lag of a series of a billion values is 675.
OVERLAP = 1_000
ROWS_AT_ONCE = 20_000
LEAST = 10
RESULT = "statistic double, p_value double, used_lag int, n_obs int, crit_1 double, crit_5 double, crit_10 double, is_stationary boolean, n_diffs int"


def largest_lag(n: int) -> int:
    return max(0, min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 2))


def _products(y: np.ndarray, rows: np.ndarray, lags: int) -> np.ndarray:
    """Summed products of (level, differences at lags 1 to ``lags``, 1, target) over ``rows`` of ``y``."""
    dy, total = np.diff(y), np.zeros((lags + 3, lags + 3))
    for some in np.array_split(rows, len(rows) // ROWS_AT_ONCE + 1):
        columns = np.stack([y[some], *[dy[some - j] for j in range(1, lags + 1)], np.ones(len(some)), dy[some]])
        total += columns @ columns.T
    return total


def _regress(products: np.ndarray, lags: int) -> tuple[float, float]:
    """(squared residuals, t-ratio of the level) of the regression on ``lags`` differences."""
    used = [*range(lags + 1), -2]
    inner, outer, target = products[np.ix_(used, used)], products[used, -1], products[-1, -1]
    scale = np.sqrt(np.diag(inner))
    if not (scale > 0).all():
        return 0.0, 0.0
    try:
        inverse = np.linalg.inv(inner / np.outer(scale, scale))
    except np.linalg.LinAlgError:
        return 0.0, 0.0
    beta = inverse @ (outer / scale)
    rest = max(float(target - beta @ (outer / scale)), 0.0)
    error = math.sqrt(rest / max(products[-2, -2] - len(used), 1) * max(inverse[0, 0], 0.0))
    return rest, float(beta[0] / error) if error > 0 else 0.0


def _test(products: np.ndarray, head: np.ndarray) -> dict:
    """Choose the lags by AIC on the rows that all regressions share, then fit on all usable rows."""
    most, n = products.shape[0] - 3, products[-2, -2]
    scores = [n * math.log(max(_regress(products, k)[0], 1e-300) / n) + 2 * (k + 2) if n > k + 2 else math.inf for k in range(most + 1)]
    best = int(np.argmin(scores))
    used = [*range(best + 1), -2, -1]
    products = products[np.ix_(used, used)] + _products(head, np.arange(best, most), best)
    statistic, rows = _regress(products, best)[1], int(products[-2, -2])
    critical = adf_critical(rows)
    return {"statistic": statistic, "used_lag": best, "n_obs": rows, **{f"crit_{level}": critical[level] for level in (1, 5, 10)}}


def adf_test(known: DataFrame, keys: list[str]) -> DataFrame:
    """Test of every series of known values (``keys..., pos, y``). Under 10 values the statistic is 0 and p 1."""
    ship_package(known.sparkSession)
    stats = known.groupBy(*keys).agg(F.count("*").alias("_n"), F.avg("y").alias("_mean"))
    stats = stats.withColumn("_block", F.explode(F.sequence(F.lit(0), F.expr(f"cast((_n - 1) div {BLOCK} as int)"))))
    places = F.array_distinct(F.array(*[F.expr(f"cast(greatest(pos + {shift}, 0) div {BLOCK} as int)") for shift in (0, OVERLAP, -1)]))
    rows = known.select(*keys, "pos", "y", F.explode(places).alias("_block")).join(stats, [*keys, "_block"])
    kind = known.select(*keys).schema
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kind)

    def sum_up(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("pos")
        first, start = group.iloc[0], int(group["pos"].iloc[0])
        y, n = group["y"].to_numpy(float) - first["_mean"], int(first["_n"])
        lags, own = largest_lag(n), int(first["_block"]) * BLOCK
        made = {"_n": n, "products": [], "head": []}
        if n >= LEAST:
            usable = np.arange(max(own, lags), min(own + BLOCK, n - 1)) - start
            made |= {"products": _products(y, usable, lags).ravel(), "head": y[: lags + 1] if own == 0 else []}
        return pd.DataFrame([{k: first[k] for k in keys} | made])

    def solve(group: pd.DataFrame) -> pd.DataFrame:
        found = {"statistic": 0.0, "p_value": 1.0, "used_lag": None, "n_obs": None, "crit_1": None, "crit_5": None, "crit_10": None}
        if group["_n"].iloc[0] >= LEAST:
            products = np.sum([np.asarray(p) for p in group["products"]], axis=0)
            side = math.isqrt(len(products))
            found |= _test(products.reshape(side, side), np.concatenate([np.asarray(h, float) for h in group["head"]]))
            found["p_value"] = adf_pvalue(found["statistic"])
        stationary = found["p_value"] < 0.05
        return pd.DataFrame([{k: group[k].iloc[0] for k in keys} | found | {"is_stationary": stationary, "n_diffs": int(not stationary)}])

    summed = spread_groups(rows, [*keys, "_block"]).groupBy(TASK_COLUMN, *keys, "_block").applyInPandas(sum_up, f"{schema}, _n long, products array<double>, head array<double>")
    return summed.groupBy(*keys).applyInPandas(solve, f"{schema}, {RESULT}")
