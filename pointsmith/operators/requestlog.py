"""Service request-log reports: outcome classes, latency percentiles and top errors.

Exact percentiles use the zero-based index rule ``L[floor(p * n)]`` (so the
median of 1, 2, 3, 4 is 3). They come from counts per value, never from sorting
an endpoint's requests.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointsmith.session import cut_lineage

# Business-rejection classes, first match wins: (substring, class). The texts
# are the service's messages for too few points, stock, the activity cap,
# failed sign-in / not signed in, and an expired code.
REJECTION_RULES = [
    ("积分不足", "no_points"),
    ("库存", "no_stock"),
    ("上限", "points_limit"),
    ("工号或姓名不正确", "login_fail"),
    ("未登录", "login_fail"),
    ("过期", "qr_expired"),
]
REJECTION_STATUSES = [400, 401, 403, 404]
# Percentiles of the latency report as exact fractions (numerator, denominator).
PERCENTILES = {"p50_ms": (1, 2), "p90_ms": (9, 10), "p99_ms": (99, 100)}
MESSAGE_CHARS = 80
APPROX_ACCURACY = 10000


def classify(status: Column, error: Column) -> Column:
    """Outcome class of one request."""
    rejected = status.isin(REJECTION_STATUSES) & error.isNotNull() & (error != "")
    reason = F.lit("other_rejection")
    for text, label in reversed(REJECTION_RULES):
        reason = F.when(error.contains(text), F.lit(label)).otherwise(reason)
    return (F.when(status == 200, F.lit("success"))
            .when(rejected, reason)
            .otherwise(F.lit("system_error")))


def outcome_breakdown(log: DataFrame) -> DataFrame:
    """Count and share of every outcome present; each request counts once."""
    counts = (log.select(classify(F.col("status"), F.col("error")).alias("outcome"))
              .groupBy("outcome").agg(F.count(F.lit(1)).cast("bigint").alias("count")))
    total = log.agg(F.count(F.lit(1))).scalar()
    return counts.select("outcome", "count", (F.col("count") / total).cast("double").alias("share"))


OUTCOME_BREAKDOWN_SQL = """
WITH c AS (SELECT CASE WHEN status=200 THEN 'success'
  WHEN status IN (400,401,403,404) AND error IS NOT NULL AND error <> '' THEN
    CASE WHEN contains(error,'积分不足') THEN 'no_points' WHEN contains(error,'库存') THEN 'no_stock'
      WHEN contains(error,'上限') THEN 'points_limit'
      WHEN contains(error,'工号或姓名不正确') OR contains(error,'未登录') THEN 'login_fail'
      WHEN contains(error,'过期') THEN 'qr_expired' ELSE 'other_rejection' END
  ELSE 'system_error' END outcome FROM request_log)
SELECT outcome, CAST(count(*) AS BIGINT) count, CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM request_log) share
FROM c GROUP BY outcome
"""


def exact_percentiles(values: DataFrame, key: str, value: str,
                      fractions: dict[str, tuple[int, int]] = PERCENTILES) -> DataFrame:
    """Per ``key``: ``n`` and, for each named fraction a/b, the value at zero-based rank floor(a n / b).

    Equal values are counted before the shuffle and travel as one row. The counts are cut into ranges of
    (key, value); running totals over the ranges show which of them hold a wanted rank, and only those are added up
    value by value. So no task holds more than one range, however often a value occurs.
    """
    counts = cut_lineage(
        values.select(F.col(key).alias("k"), F.col(value).cast("double").alias("v")).filter(F.col("v").isNotNull())
        .groupBy("k", "v").agg(F.count(F.lit(1)).alias("c"))
        .repartitionByRange("k", "v").withColumn("part", F.spark_partition_id()), "value-counts")
    whole = Window.partitionBy("k")
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = counts.groupBy("k", "part").agg(F.sum("c").alias("size")).select(
        "k", "part", "size", F.sum("size").over(whole).alias("n"), F.coalesce(F.sum("size").over(before), F.lit(0)).alias("low"))
    rank = {name: F.expr(f"(n * {a}) div {b}") for name, (a, b) in fractions.items()}
    holding = [(r >= F.col("low")) & (r < F.col("low") + F.col("size")) for r in rank.values()]
    held = parts.filter(reduce(or_, holding)).select(F.col("k").alias("_k"), F.col("part").alias("_part"), "n", "low")
    upto = F.col("low") + F.sum("c").over(Window.partitionBy("k", "part").orderBy("v"))
    found = (counts.join(held, F.col("k").eqNullSafe(F.col("_k")) & (F.col("part") == F.col("_part")))
             .withColumn("upto", upto))
    return found.groupBy("k").agg(F.max("n").alias("n"), *(
        F.max(F.when((r >= F.col("upto") - F.col("c")) & (r < F.col("upto")), F.col("v"))).alias(name)
        for name, r in rank.items())).withColumnRenamed("k", key)


def latency_summary(log: DataFrame) -> DataFrame:
    """Per endpoint: requests, throughput, mean and exact P50/P90/P99 latency."""
    requests = log.groupBy("endpoint").agg(F.count(F.lit(1)).cast("bigint").alias("requests"),
                                           F.avg("latency_ms").cast("double").alias("mean_ms"))
    span = log.agg((F.timestamp_diff("MICROSECOND", F.min("ts"), F.max("ts")) / 1e6)).scalar()
    pct = exact_percentiles(log, "endpoint", "latency_ms").drop("n").withColumnRenamed("endpoint", "_endpoint")
    per_second = F.when(span > 0, F.col("requests") / span).cast("double")
    return (requests.join(pct, F.col("endpoint").eqNullSafe(F.col("_endpoint")), "left")
            .select("endpoint", "requests", "mean_ms", *[F.col(c).cast("double").alias(c) for c in PERCENTILES],
                    per_second.alias("per_second")))


LATENCY_SUMMARY_SQL = """
WITH v AS (SELECT endpoint, latency_ms, row_number() OVER (PARTITION BY endpoint ORDER BY latency_ms) - 1 rn,
             count(*) OVER (PARTITION BY endpoint) n
           FROM request_log WHERE latency_ms IS NOT NULL),
p AS (SELECT endpoint,
  max(CASE WHEN rn = (n*1)//2 THEN latency_ms END) p50_ms,
  max(CASE WHEN rn = (n*9)//10 THEN latency_ms END) p90_ms,
  max(CASE WHEN rn = (n*99)//100 THEN latency_ms END) p99_ms FROM v GROUP BY endpoint),
span AS (SELECT epoch_us(max(ts)) - epoch_us(min(ts)) us FROM request_log)
SELECT r.endpoint, CAST(count(*) AS BIGINT) requests, CAST(avg(latency_ms) AS DOUBLE) mean_ms,
  any_value(p.p50_ms) p50_ms, any_value(p.p90_ms) p90_ms, any_value(p.p99_ms) p99_ms,
  CASE WHEN any_value(span.us) > 0 THEN count(*) / (any_value(span.us) / 1e6) END per_second
FROM request_log r LEFT JOIN p ON p.endpoint IS NOT DISTINCT FROM r.endpoint, span GROUP BY r.endpoint
"""


def latency_percentiles_approx(log: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Per endpoint: exact count and approximate P50/P90/P99 from one mergeable summary pass."""
    vals = log.filter(F.col("latency_ms").isNotNull())
    q = F.approx_percentile("latency_ms", F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)), accuracy)
    agg = log.select("endpoint").distinct().join(
        vals.groupBy("endpoint").agg(F.count(F.lit(1)).cast("bigint").alias("requests"), q.alias("q")),
        "endpoint", "left")
    return agg.select("endpoint", F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"),
                      *[F.col("q")[i].cast("double").alias(c) for i, c in enumerate(PERCENTILES)])


def top_errors(log: DataFrame, k: int = 8) -> DataFrame:
    """Most frequent messages (first 80 characters) among unclassified rejections and system errors."""
    cls = classify(F.col("status"), F.col("error"))
    msg = F.substring(F.coalesce(F.col("error"), F.lit("")), 1, MESSAGE_CHARS)
    counts = (log.filter(cls.isin("other_rejection", "system_error"))
              .groupBy(msg.alias("message")).agg(F.count(F.lit(1)).cast("bigint").alias("count")))
    order = [F.desc("count"), F.col("message")]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "message", "count")


TOP_ERRORS_SQL = """
WITH c AS (SELECT error, CASE WHEN status=200 THEN 'success'
  WHEN status IN (400,401,403,404) AND error IS NOT NULL AND error <> '' THEN
    CASE WHEN contains(error,'积分不足') THEN 'no_points' WHEN contains(error,'库存') THEN 'no_stock'
      WHEN contains(error,'上限') THEN 'points_limit'
      WHEN contains(error,'工号或姓名不正确') OR contains(error,'未登录') THEN 'login_fail'
      WHEN contains(error,'过期') THEN 'qr_expired' ELSE 'other_rejection' END
  ELSE 'system_error' END outcome FROM request_log),
g AS (SELECT substring(coalesce(error,''), 1, 80) message, CAST(count(*) AS BIGINT) count FROM c
      WHERE outcome IN ('other_rejection','system_error') GROUP BY 1 ORDER BY count DESC, message LIMIT 8)
SELECT CAST(row_number() OVER (ORDER BY count DESC, message) AS INTEGER) rank, message, count FROM g
"""


def load_test_report(log: DataFrame, k: int = 8) -> DataFrame:
    """One nested row: outcome classes with shares, per-endpoint latency figures and the top errors."""
    def as_list(df: DataFrame, name: str, order: str) -> DataFrame:
        return df.agg(F.array_sort(F.collect_list(F.struct(F.col(order).alias("_o"), *df.columns)))
                      .alias("_l")).select(F.transform("_l", lambda x: x.dropFields("_o")).alias(name))
    totals = log.agg(F.count(F.lit(1)).cast("bigint").alias("total_requests"),
                     F.count_if(F.col("status") == 200).cast("bigint").alias("succeeded"))
    return (totals
            .crossJoin(as_list(outcome_breakdown(log), "outcomes", "outcome"))
            .crossJoin(as_list(latency_summary(log), "latency", "endpoint"))
            .crossJoin(as_list(top_errors(log, k), "top_errors", "rank")))
