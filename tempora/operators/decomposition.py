"""Classical seasonal decomposition per series, component strength, period and model-type detection.

Input is the known values of each series numbered ``pos`` = 0..n-1 (``y`` non-NULL). The trend is a
centred moving average (a 2 x m average for even m) over a ``rowsBetween`` frame; head and tail
rows without a full window take least-squares lines (``regr_slope``/``regr_intercept`` over the
series) fitted on the nearest m trend values. Phase means come from a small per-(series, phase)
aggregate joined back, which adaptive execution broadcasts when its measured size allows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tempora.session import cut_lineage


def centred_trend(known: DataFrame, keys: list[str], m: int) -> DataFrame:
    """Adds ``n`` and ``trend`` (NULL where the centred window does not fit)."""
    h = m // 2
    w = Window.partitionBy(*keys).orderBy("pos")
    part = Window.partitionBy(*keys)
    s = known.withColumn("n", F.count(F.lit(1)).over(part))
    total = F.sum("y").over(w.rowsBetween(-h, h))
    if m % 2 == 1:
        tr = total / m
    else:
        tr = (total - 0.5 * (F.lag("y", h).over(w) + F.lead("y", h).over(w))) / m
    inside = (F.col("pos") >= h) & (F.col("pos") <= F.col("n") - 1 - h)
    return s.withColumn("trend", F.when(inside, tr))


def extrapolate_trend(s: DataFrame, keys: list[str], m: int) -> DataFrame:
    """Fill head and tail trend from lines fitted on [h, min(h+m, b)) and [max(h, b-m), b), b = n-1-h."""
    h = m // 2
    part = Window.partitionBy(*keys)
    p, b = F.col("pos"), F.col("n") - 1 - h
    head = (p >= h) & (p < F.least(F.lit(h + m), b))
    tail = (p >= F.greatest(F.lit(h), b - m)) & (p < b)
    tr = F.col("trend")
    s = (
        s.withColumn("_hs", F.regr_slope(F.when(head, tr), F.when(head, p)).over(part))
        .withColumn("_hi", F.regr_intercept(F.when(head, tr), F.when(head, p)).over(part))
        .withColumn("_ts", F.regr_slope(F.when(tail, tr), F.when(tail, p)).over(part))
        .withColumn("_ti", F.regr_intercept(F.when(tail, tr), F.when(tail, p)).over(part))
    )
    filled = (
        F.when(tr.isNotNull(), tr)
        .when(p < h, F.col("_hi") + F.col("_hs") * p)
        .otherwise(F.col("_ti") + F.col("_ts") * p)
    )
    return s.withColumn("trend", filled).drop("_hs", "_hi", "_ts", "_ti")


def seasonal_from_detrended(s: DataFrame, keys: list[str], m: int, multiplicative: bool) -> DataFrame:
    """Phase means of y - trend (or y / trend), centred on their plain mean; adds seasonal and resid."""
    det = (F.col("y") / F.col("trend")) if multiplicative else (F.col("y") - F.col("trend"))
    s = s.withColumn("phase", F.pmod(F.col("pos"), F.lit(m)).cast("int")).withColumn("_det", det)
    means = s.groupBy(*keys, "phase").agg(F.avg("_det").alias("_pm"))
    centre = F.avg("_pm").over(Window.partitionBy(*keys))
    means = means.withColumn("seasonal", (F.col("_pm") / centre) if multiplicative else (F.col("_pm") - centre)).drop("_pm")
    out = s.drop("_det").join(means, [*keys, "phase"], "left")
    resid = (F.col("y") / (F.col("trend") * F.col("seasonal"))) if multiplicative else (F.col("y") - F.col("trend") - F.col("seasonal"))
    return out.withColumn("resid", resid)


def decompose(known: DataFrame, keys: list[str], m: int = 7, multiplicative: bool = False, extrapolate: bool = True) -> DataFrame:
    """Rows ``keys..., pos, ts, observed, trend, seasonal, resid`` for series with n >= 2m.

    Without ``extrapolate`` rows lacking a centred trend are dropped (used for scoring periods)."""
    s = centred_trend(known, keys, m).filter(F.col("n") >= 2 * m)
    if multiplicative:
        bad = F.max(F.when(F.col("y") <= 0, 1).otherwise(0)).over(Window.partitionBy(*keys))
        s = s.withColumn("_bad", bad).filter(F.col("_bad") == 0).drop("_bad")
    if extrapolate:
        s = extrapolate_trend(s, keys, m)
    else:
        s = s.filter(F.col("trend").isNotNull())
    out = seasonal_from_detrended(s, keys, m, multiplicative)
    return out.withColumnRenamed("y", "observed")


def component_strength(components: DataFrame, keys: list[str]) -> DataFrame:
    vt, vs, vr, vy = (F.var_pop(c) for c in ("trend", "seasonal", "resid", "observed"))
    agg = components.groupBy(*keys).agg(vt.alias("vt"), vs.alias("vs"), vr.alias("vr"), vy.alias("vy"))
    ss = F.when(F.col("vs") + F.col("vr") != 0, F.greatest(F.lit(0.0), 1 - F.col("vr") / (F.col("vs") + F.col("vr"))))
    ts = F.when(F.col("vt") + F.col("vr") != 0, F.greatest(F.lit(0.0), 1 - F.col("vr") / (F.col("vt") + F.col("vr"))))
    rr = F.when(F.col("vy") != 0, F.col("vr") / F.col("vy"))
    return agg.select(*keys, ss.alias("seasonal_strength"), ts.alias("trend_strength"), rr.alias("resid_ratio"))


CANDIDATE_PERIODS = [7, 12, 24, 30, 365]


def period_scores(known: DataFrame, keys: list[str], candidates=CANDIDATE_PERIODS) -> DataFrame:
    """``keys..., period, score, cand_idx`` for every candidate with m < n/3 (no extrapolation).

    The series is read once for all candidates: the trend of any period is a difference of two running sums, and
    the score is one less the share of the detrended variance that lies within the phases.
    """
    order = Window.partitionBy(*keys).orderBy("pos")
    part = Window.partitionBy(*keys)
    # running sums of what differs from the mean stay small
    s = known.select(*keys, "pos", (F.col("y") - F.avg("y").over(part)).alias("y"), F.count("*").over(part).alias("n"))
    s = s.withColumn("so_far", F.sum("y").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    tried = []
    for idx, m in enumerate(candidates):
        h = m // 2
        total = F.lead("so_far", h).over(order) - F.coalesce(F.lag("so_far", h + 1).over(order), F.lit(0.0))
        if m % 2 == 0:
            total = total - 0.5 * (F.lag("y", h).over(order) + F.lead("y", h).over(order))
        fits = (F.col("n") / 3 > m) & (F.col("pos") >= h) & (F.col("pos") <= F.col("n") - 1 - h)
        tried.append(F.struct(F.lit(idx).alias("cand_idx"), F.lit(m).alias("period"), F.pmod("pos", F.lit(m)).alias("phase"), F.when(fits, F.col("y") - total / m).alias("rest")))
    rests = s.select(*keys, F.array(*tried).alias("tried")).select(*keys, F.inline("tried")).where("rest IS NOT NULL")
    phases = rests.groupBy(*keys, "cand_idx", "period", "phase").agg(F.count("*").alias("_n"), F.avg("rest").alias("_mean"), F.var_pop("rest").alias("_var"))
    sums = phases.groupBy(*keys, "cand_idx", "period").agg(*[F.sum(F.expr(x)).alias(name) for name, x in (("_rows", "_n"), ("_within", "_n * _var"), ("_first", "_n * _mean"), ("_second", "_n * _mean * _mean"))])
    whole = F.col("_within") + F.col("_second") - F.col("_first") * F.col("_first") / F.col("_rows")
    return sums.select(*keys, "period", F.when(whole > 0, 1 - F.col("_within") / whole).alias("score"), "cand_idx")


def detect_period(known: DataFrame, keys: list[str], candidates=CANDIDATE_PERIODS) -> DataFrame:
    scores = period_scores(known, keys, candidates)
    w = Window.partitionBy(*keys).orderBy(F.col("score").desc_nulls_last(), "cand_idx")
    ranked = scores.withColumn("rank", F.row_number().over(w).cast("int")).drop("cand_idx")
    series = known.select(*keys).distinct()
    none = series.join(ranked.select(*keys).distinct(), keys, "left_anti").select(
        *keys, F.lit(None).cast("int").alias("period"), F.lit(0.0).alias("score"), F.lit(1).alias("rank")
    )
    return ranked.select(*keys, F.col("period").cast("int"), "score", "rank").unionByName(none)


def model_type(known: DataFrame, keys: list[str], m: int = 7) -> DataFrame:
    """Additive unless the multiplicative residual variance is smaller (both without extrapolation)."""
    add = decompose(known, keys, m, extrapolate=False).groupBy(*keys).agg(F.var_pop("resid").alias("var_add"))
    mult = decompose(known, keys, m, multiplicative=True, extrapolate=False).groupBy(*keys).agg(F.var_pop("resid").alias("var_mult"))
    series = known.select(*keys).distinct()
    out = series.join(add, keys, "left").join(mult, keys, "left")
    mt = F.when(F.col("var_add").isNotNull() & F.col("var_mult").isNotNull() & (F.col("var_mult") < F.col("var_add")),
                F.lit("multiplicative")).otherwise(F.lit("additive"))
    return out.withColumn("model_type", mt).select(*keys, "model_type", "var_add", "var_mult")


def seasonality_survey(known: DataFrame, keys: list[str], candidates=CANDIDATE_PERIODS) -> DataFrame:
    """Best period per series with the strengths and model type at that period (7 when none)."""
    best = detect_period(known, keys, candidates).filter(F.col("rank") == 1).select(
        *keys, F.col("period").alias("best_period"), "score"
    )
    chosen = cut_lineage(best.withColumn("_m", F.coalesce(F.col("best_period"), F.lit(7))), "best_periods")
    placed = cut_lineage(known.join(chosen.select(*keys, "_m"), keys), "series_by_period")
    per = []
    for m in sorted(set(candidates) | {7}):  # each series is decomposed at its own period only
        own = placed.filter(F.col("_m") == m).drop("_m")
        per.append(component_strength(decompose(own, keys, m), keys).join(model_type(own, keys, m).select(*keys, "model_type"), keys, "full"))
    out = chosen.join(reduce(DataFrame.unionByName, per), keys, "left")
    return out.select(
        *keys, "best_period", "score", "seasonal_strength", "trend_strength",
        F.coalesce(F.col("model_type"), F.lit("additive")).alias("model_type"),
    )


def decompose_stl(known: DataFrame, keys: list[str], m: int = 7, seasonal: int = 13, trend: int | None = None,
                  robust: bool = True) -> DataFrame:
    """Robust STL of every series with at least two full cycles: rows ``keys..., pos, ts, observed,
    trend, seasonal, resid``. One grouped pandas function per series, spread over the partitions."""
    import pandas as pd
    from pyspark.sql.types import DoubleType, StructField, StructType

    from tempora.functions.stl import stl
    from tempora.session import TASK_COLUMN, ship_package, spread_groups

    ship_package(known.sparkSession)
    base = known.select(*keys, "pos", "ts", "y")
    part = Window.partitionBy(*keys)
    base = base.withColumn("_n", F.count(F.lit(1)).over(part)).filter(F.col("_n") >= 2 * m).drop("_n")
    key_fields = base.select(*keys, "pos", "ts").schema.fields
    schema = StructType([*key_fields, *[StructField(c, DoubleType()) for c in ("observed", "trend", "seasonal", "resid")]])
    names = schema.fieldNames()

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("pos")
        y = pdf["y"].to_numpy(dtype=float)
        tr, se, re = stl(y, m, seasonal, trend, robust=robust)
        out = pdf[[*keys, "pos", "ts"]].assign(observed=y, trend=tr, seasonal=se, resid=re)
        return out[names]

    return spread_groups(base, keys).groupBy(TASK_COLUMN, *keys).applyInPandas(run, schema)
