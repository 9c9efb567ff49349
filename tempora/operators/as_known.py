"""Series as they were known at past moments, on two time axes: the day a value is for and the time it was booked.

A day's value changes as bookings and corrections arrive. Each value is a version that holds from its
booking to the next one. What a forecaster would have had at a cutoff follows from running sums over
versions coming and going, and from the few versions that can be among its latest values. The
history is never rebuilt or copied for a cutoff.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def versions(bookings: DataFrame, keys: list[str]) -> DataFrame:
    """``keys..., day, y, since, until`` from ``keys..., day, y, booked_at, booking_id``.

    A version is known at every moment after ``since`` up to and including ``until`` (null: for good). A
    value for a later day than the moment is not known yet. Of bookings at one moment the largest id counts.
    """
    next_booking = F.lead("booked_at").over(Window.partitionBy(*keys, "day").orderBy("booked_at", "booking_id"))
    found = bookings.select(*keys, "day", "y", F.greatest("booked_at", "day").alias("since"), next_booking.alias("until"))
    return found.where("until IS NULL OR until > since")


def _totals_at(known: DataFrame, cutoffs: DataFrame, keys: list[str]) -> DataFrame:
    """Number and mean of the values known at each cutoff, from running sums over comings and goings."""
    moves = F.array(F.struct(F.col("since").alias("at"), F.lit(1).alias("n"), F.col("y").alias("y")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("n"), (-F.col("y")).alias("y")))
    events = known.select(*keys, F.inline(moves)).where("at IS NOT NULL")
    both = events.unionByName(cutoffs.select(*keys, "fold", F.col("cutoff").alias("at")), allowMissingColumns=True)
    # a cutoff comes before what is booked at the same moment
    before = Window.partitionBy(*keys).orderBy("at", F.col("fold").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    summed = both.withColumn("n_train", F.sum("n").over(before)).withColumn("total", F.sum("y").over(before)).where("fold IS NOT NULL")
    n = F.coalesce("n_train", F.lit(0))
    return summed.select(*keys, "fold", n.alias("n_train"), F.when(n > 0, F.col("total") / n).alias("train_mean"))


def _latest_at(found: DataFrame, cutoffs: DataFrame, keys: list[str], depth: int) -> DataFrame:
    """The ``depth`` latest days known at each cutoff, newest first.

    Once ``depth`` later days are known for good, a day is out of reach of all later cutoffs, so each
    version is looked at for the few cutoffs before that.
    """
    following = Window.partitionBy(*keys).orderBy("day").rowsBetween(1, depth)
    lasting = found.where("until IS NULL AND y IS NOT NULL").select(*keys, "day", "since")
    lasting = lasting.select(*keys, "day", F.when(F.count("since").over(following) == depth, F.max("since").over(following)).otherwise(F.lit("9999-01-01").cast("timestamp_ntz")).alias("leaves"))
    # a day without a lasting value leaves no later than the next day that has one
    from_here = Window.partitionBy(*keys).orderBy(F.desc("day")).rangeBetween(Window.unboundedPreceding, 0)
    placed = found.join(lasting, [*keys, "day"], "left").withColumn("leaves", F.last("leaves", ignorenulls=True).over(from_here))
    moments = cutoffs.groupBy(*keys).agg(F.collect_list(F.struct("fold", "cutoff")).alias("moments"))
    reached = lambda m: (m["cutoff"] > F.col("since")) & F.coalesce(m["cutoff"] <= F.least("until", "leaves"), F.lit(True))
    candidates = placed.where("y IS NOT NULL").join(moments, keys).select(*keys, "day", "y", F.inline(F.filter("moments", reached)))
    newest = F.slice(F.sort_array(F.collect_list(F.struct("day", "y")), asc=False), 1, depth)
    return candidates.groupBy(*keys, "fold").agg(newest.alias("latest"))


def state_at(found: DataFrame, cutoffs: DataFrame, keys: list[str], depth: int) -> DataFrame:
    """What a forecaster fitted at each cutoff would have known: ``keys..., fold, n_train, train_mean, recent, last_ts``.

    ``found`` comes from ``versions``, ``cutoffs`` is ``keys..., fold, cutoff``. ``recent`` has the ``depth`` latest
    values, newest first. Where nothing was known, ``n_train`` is 0 and the rest null.
    """
    totals = _totals_at(found.where("y IS NOT NULL"), cutoffs, keys)
    latest = _latest_at(found, cutoffs, keys, depth)
    padded = F.slice(F.concat(F.col("latest.y"), F.array_repeat(F.lit(None).cast("double"), depth)), 1, depth)
    return totals.join(latest, [*keys, "fold"], "left").select(*keys, "fold", "n_train", "train_mean", padded.alias("recent"), F.get("latest.day", F.lit(0)).alias("last_ts"))
