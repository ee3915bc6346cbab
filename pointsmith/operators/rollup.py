"""The ledger added up by day, type, item and person, and the campaign figures that follow from it.

The figures take any roll-up that holds the keys they need. A stored one, kept by day, feeds the
whole dashboard without another look at the ledger; a single report rolls up by its own keys only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointsmith.operators.common import ACTIVITY, FAILED, INITIAL, QUIZ, REDEEM, REFUNDED, SUCCESS, sum_if

KEYS = ["day", "type", "product_name", "employee_id"]
FIGURES = ["op_count", "success_count", "fail_count", "refund_count", "total_points"]
SCHEMA = "type string, product_name string, employee_id string, " + ", ".join(f"{c} bigint" for c in FIGURES) + ", day date"

# Display position of the dashboard's ledger types; other types get 0.
TYPE_POSITIONS = {INITIAL: 1, ACTIVITY: 2, REDEEM: 3}


def roll_up(ledger: DataFrame, *keys: str) -> DataFrame:
    """Rows by status and successful points per ``keys`` (by default all of ``KEYS``); one pass, combined before the shuffle."""
    s = F.col("status")
    return (ledger.withColumn("day", F.to_date("created_at")).groupBy(*(keys or KEYS))
            .agg(F.count(F.lit(1)).alias("op_count"), F.count_if(s == SUCCESS).alias("success_count"),
                 F.count_if(s == FAILED).alias("fail_count"), F.count_if(s == REFUNDED).alias("refund_count"),
                 sum_if(s == SUCCESS).alias("total_points")))


def write_days(rollup: DataFrame, path: str, only: bool = False) -> None:
    """Store a roll-up by day. With ``only``, the days in ``rollup`` are replaced and the files of all others stay."""
    (rollup.repartitionByRange(*KEYS).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic" if only else "static").partitionBy("day").parquet(path))


def read_days(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCHEMA).parquet(path).select(*KEYS, *FIGURES)


def _by_person(rollup: DataFrame, key: str) -> DataFrame:
    """One row per person and ``key``, so that people can be counted without a distinct aggregate."""
    return rollup.groupBy(key, "employee_id").agg(*(F.sum(c).alias(c) for c in FIGURES))


def _people(reached: Column) -> Column:
    return F.count_if(F.col("employee_id").isNotNull() & reached).cast("bigint").alias("participants")


def _sum(figure: str, name: str | None = None) -> Column:
    return F.sum(figure).cast("bigint").alias(name or figure)


def type_position(t: Column) -> Column:
    out = F.lit(0)
    for name, pos in TYPE_POSITIONS.items():
        out = F.when(t == name, F.lit(pos)).otherwise(out)
    return out.cast("int").alias("position")


def latest_day(rollup: DataFrame, as_of: str | None = None) -> Column:
    """The report date: the given one, or the last day of the roll-up."""
    return F.lit(as_of).cast("date") if as_of is not None else rollup.agg(F.max("day")).scalar()


def totals(rollup: DataFrame) -> DataFrame:
    """Successful points per type and the successful redemption count."""
    t = F.col("type")
    return rollup.agg(*(sum_if(t == name, "total_points").alias(f"{name}_points") for name in (INITIAL, ACTIVITY, QUIZ, REDEEM)),
                      sum_if(t == REDEEM, "success_count").alias("redeem_count"))


def type_stats(rollup: DataFrame) -> DataFrame:
    """Per type other than quiz: people reached (successful rows), rows, points, failures, refunds."""
    return (_by_person(rollup.filter(F.col("type") != QUIZ), "type").groupBy("type")
            .agg(_people(F.col("success_count") > 0), _sum("op_count"), _sum("total_points"), _sum("fail_count"),
                 _sum("refund_count"))
            .withColumn("position", type_position(F.col("type"))))


def day_stats(rollup: DataFrame, day: Column) -> DataFrame:
    """Per type other than quiz on one day: people and rows of any status, successful points."""
    return (_by_person(rollup.filter((F.col("type") != QUIZ) & (F.col("day") == day)), "type").groupBy("type")
            .agg(_people(F.lit(True)), _sum("op_count"), _sum("total_points"))
            .withColumn("position", type_position(F.col("type"))))


def trend(rollup: DataFrame, day: Column) -> DataFrame:
    """Successful activity and redeem counts per date from six days before ``day`` on, with no upper bound."""
    t = F.col("type")
    return (rollup.filter(t.isin(ACTIVITY, REDEEM) & (F.col("day") >= F.date_sub(day, 6))).groupBy("day")
            .agg(sum_if(t == ACTIVITY, "success_count").alias("activity_ops"),
                 sum_if(t == REDEEM, "success_count").alias("redeem_ops")))


def _ranked(items: DataFrame, by: str, k: int) -> DataFrame:
    order = [F.desc(by), F.col("name")]
    return items.orderBy(*order).limit(k).withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def _items(rollup: DataFrame, type_: str, count: str) -> DataFrame:
    done = rollup.filter((F.col("type") == type_) & (F.col("success_count") > 0))
    return (_by_person(done, "product_name").groupBy(F.col("product_name").alias("name"))
            .agg(_people(F.lit(True)), _sum("success_count", count), _sum("total_points")))


def activity_ranking(rollup: DataFrame, k: int) -> DataFrame:
    """Activities by name: distinct people, scans and points; top ``k`` by people."""
    return _ranked(_items(rollup, ACTIVITY, "scan_count"), "participants", k).select(
        "rank", "name", "participants", "scan_count", "total_points")


def product_ranking(rollup: DataFrame, k: int) -> DataFrame:
    """Products by name: redemptions, points and distinct people; top ``k`` by redemptions."""
    return _ranked(_items(rollup, REDEEM, "redeem_count"), "redeem_count", k).select(
        "rank", "name", "redeem_count", "total_points", "participants")


def as_list(df: DataFrame, name: str, order: str) -> DataFrame:
    """A small table folded into one row with an array of its rows, in the order of a column."""
    return df.agg(F.array_sort(F.collect_list(F.struct(F.col(order).alias("_o"), *df.columns))).alias("_l")).select(
        F.transform("_l", lambda x: x.dropFields("_o")).alias(name))


def ledger_figures(rollup: DataFrame, as_of: str | None = None, k: int = 20) -> DataFrame:
    """One row with every dashboard figure that comes from the ledger: five totals and five lists."""
    day, out = latest_day(rollup, as_of), totals(rollup)
    for df, name, order in ((type_stats(rollup), "type_stats", "position"), (day_stats(rollup, day), "today_stats", "position"),
                            (trend(rollup, day), "daily_trend", "day"),
                            (activity_ranking(rollup, k), "activity_ranking", "rank"),
                            (product_ranking(rollup, k), "product_ranking", "rank")):
        out = out.crossJoin(as_list(df, name, order))
    return out


LEDGER_ROLLUP_REFRESH_SQL = """
WITH r AS (SELECT DISTINCT l.id FROM refund_requests q JOIN points_ledger l ON l.id = q.ledger_id
           WHERE l.status = 'success' AND (q.endpoint <> 'activity' OR l.type = 'activity')),
n AS (SELECT l.*, CASE WHEN r.id IS NULL THEN l.status ELSE 'refunded' END AS now
      FROM points_ledger l LEFT JOIN r ON r.id = l.id)
SELECT CAST(created_at AS DATE) AS day, type, product_name, employee_id, CAST(count(*) AS BIGINT) AS op_count,
  CAST(count(*) FILTER (now = 'success') AS BIGINT) AS success_count,
  CAST(count(*) FILTER (now = 'failed') AS BIGINT) AS fail_count,
  CAST(count(*) FILTER (now = 'refunded') AS BIGINT) AS refund_count,
  CAST(coalesce(sum(points) FILTER (now = 'success'), 0) AS BIGINT) AS total_points
FROM n GROUP BY 1, 2, 3, 4
"""
