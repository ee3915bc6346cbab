"""Row filters and small derived values shared across operators."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointsmith.functions.text import parse_signed_long

# Ledger types: credits and the debit.
QUIZ, ACTIVITY, INITIAL, REDEEM = "quiz", "activity", "initial", "redeem"
SUCCESS, FAILED, REFUNDED = "success", "failed", "refunded"
PASS_SCORE = 100
STAGES = [1, 2, 3, 4, 5]
# Points of the one-time completion bonus and the passing rows it needs.
BONUS_POINTS = 20
BONUS_ROWS = 5
# Label on the completion bonus ledger row ("all stages cleared quiz reward").
BONUS_LABEL = "全通关答题奖励"


def live_rows(df: DataFrame) -> DataFrame:
    """Hide soft-deleted rows."""
    return df.filter(F.col("deleted_at").isNull())


def members(staff: DataFrame) -> DataFrame:
    """Live non-admin staff: the base of every roster report."""
    return staff.filter(F.col("deleted_at").isNull() & ~F.col("is_admin"))


def passing_rows(scores: DataFrame) -> DataFrame:
    """Live quiz results with a passing score."""
    return scores.filter(F.col("deleted_at").isNull() & (F.col("score") == PASS_SCORE))


def sum_if(cond: Column, value: Column | str = "points") -> Column:
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(F.when(cond, value)), F.lit(0)).cast("bigint")


def ledger_sums(ledger: DataFrame, key: str = "user_id") -> DataFrame:
    """Successful points per ``key`` by type, in one pass with map-side partial sums.

    Partial aggregation happens before the shuffle, so a key holding a large
    share of the ledger (the shared booth account) costs one row per map task.
    """
    t = F.col("type")
    return (ledger.filter(F.col("status") == SUCCESS)
            .groupBy(key)
            .agg(sum_if(t == QUIZ).alias("quiz_score"),
                 sum_if(t == ACTIVITY).alias("activity_points"),
                 sum_if(t == INITIAL).alias("initial_points"),
                 sum_if(t == REDEEM).alias("used_points")))


def floor_zero(c: Column) -> Column:
    return F.greatest(c, F.lit(0)).cast("bigint")


def activity_cap(settings: DataFrame) -> DataFrame:
    """One row with ``activity_points_limit``: the setting as an integer, 0 if missing or not numeric."""
    v = parse_signed_long(F.col("value"))
    return (settings.filter(F.col("config_key") == "activity_points_limit")
            .agg(F.max(v).alias("v"))
            .select(F.coalesce(F.col("v"), F.lit(0)).cast("bigint").alias("activity_points_limit")))


def positions(df: DataFrame, order: list[Column], bucket: Column,
              partition: list[str] | tuple = (), name: str = "position") -> DataFrame:
    """1-based position of each row by ``order`` within ``partition``, computed in two levels.

    A plain ``row_number`` over ``partition`` puts each partition value (or,
    with no partition, the whole table) in one task. Here rows are first cut
    into ``bucket`` ranges, which must not decrease along ``order``: bucket
    sizes are counted with map-side partial counts, their running offsets are
    summed over the small bucket table, and ``row_number`` runs only within
    one (partition, bucket) pair. A hot key is thereby spread over many tasks.
    """
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy(*partition, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*partition).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(*partition, "_bucket",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    rn = F.row_number().over(Window.partitionBy(*partition, "_bucket").orderBy(*order))
    return (b.withColumn("_rn", rn)
            .join(offsets, [*partition, "_bucket"])
            .withColumn(name, (F.col("_offset") + F.col("_rn")).cast("bigint"))
            .drop("_bucket", "_rn", "_offset"))


def page_by_rank(df: DataFrame, key: Column, order: list[Column], page: int, size: int) -> DataFrame:
    """The rows numbered ``(page - 1) * size + 1`` to ``page * size`` by ``order``, with ``position`` and ``total``.

    ``key`` is a whole number that does not fall along ``order``. Rows are counted by ranges of it, about the
    square root of their number, and only the ranges that hold the page are sorted. So a late page costs
    no more than the first one.
    """
    low, high, n = df.agg(F.min(key), F.max(key), F.count(F.lit(1))).first()
    width = max(1, math.ceil((high - low + 1) / math.sqrt(n))) if n else 1
    first, last = (min(at, 2 ** 63 - 1) for at in ((page - 1) * size + 1, page * size))
    ranged = df.withColumn("_range", F.floor((key - F.lit(low or 0)) / F.lit(width)))
    # The counts are few, so one task can add them up.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    index = counts.select("_range", "_n", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    held = index.filter((F.col("_before") < F.lit(last)) & (F.col("_before") + F.col("_n") >= F.lit(first)))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return (ranged.join(F.broadcast(held), "_range").withColumn("position", (F.col("_before") + within).cast("bigint"))
            .filter(F.col("position").between(first, last)).drop("_range", "_n", "_before")
            .withColumn("total", F.lit(n).cast("bigint")))


def time_bucket(ts: Column, width_seconds: int, descending: bool = False) -> Column:
    """Fixed-width time bucket number of a timestamp, negated for descending orders."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    n = F.floor(F.timestamp_diff("SECOND", epoch, ts) / F.lit(width_seconds)).cast("bigint")
    return -n if descending else n


def balanced_bucket_seconds(df: DataFrame, ts: str, partition: list[str] | tuple = ()) -> int:
    """Time-bucket width that balances the two levels of :func:`positions`.

    With ``n`` rows in the largest partition value spread over ``span``
    seconds, a width of ``span / sqrt(n)`` gives that value about ``sqrt(n)``
    buckets of about ``sqrt(n)`` rows each, so neither the per-bucket window
    nor the offsets over buckets grows past ``sqrt(n)`` rows in one task.
    Computed from two small aggregates.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    secs = F.timestamp_diff("SECOND", epoch, F.col(ts))
    per = (df.groupBy(*partition).agg(F.count(F.lit(1)).alias("n")) if partition
           else df.agg(F.count(F.lit(1)).alias("n")))
    largest = per.agg(F.max("n")).first()[0] or 1
    lo, hi = df.agg(F.min(secs), F.max(secs)).first()
    span = (hi - lo + 1) if lo is not None else 1
    return max(1, int(math.ceil(span / math.sqrt(largest))))
