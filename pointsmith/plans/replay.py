"""Campaign replay: apply every kind of request in time order to rebuild ledger, stock and balances.

The requests of all four kinds (stage marks, activity scans, redemption
scans, refunds) are cut into ``batches`` consecutive time windows. Windows
apply in order; within a window the kinds apply in the order marks, awards,
redemptions, refunds, each against the state left by the previous step
(quiz results, ledger, stock). Every step is the same exact operator the
single-kind jobs use, and each window's state is written as a table under
``out_dir`` before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointsmith.operators import admission, imports, refunds
from pointsmith.operators.balances import point_balances, refresh_balances
from pointsmith.operators.common import ACTIVITY, REDEEM, SUCCESS
from pointsmith.operators.remarks import AWARD_REMARK, REDEEM_REMARK
from pointsmith.session import fresh_dir
from pointsmith.sources import sinks
from pointsmith.sources.tables import SCHEMAS, read_table

LEDGER_COLS = [f.name for f in SCHEMAS["points_ledger"].fields]


def _window_bounds(spark: SparkSession, frames: list[tuple[DataFrame, str]], batches: int):
    lo = hi = None
    for df, col in frames:
        r = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
        if r["lo"] is not None:
            lo = r["lo"] if lo is None else min(lo, r["lo"])
            hi = r["hi"] if hi is None else max(hi, r["hi"])
    step = (hi - lo) / batches
    return [(lo + step * i, lo + step * (i + 1)) for i in range(batches)]


def _in(col: str, lo, hi, last: bool):
    c = F.col(col)
    return (c >= F.lit(lo)) & ((c <= F.lit(hi)) if last else (c < F.lit(hi)))


def _appended(rows: DataFrame, ledger: DataFrame) -> DataFrame:
    numbered = sinks.number_new_rows(ledger, rows)
    return numbered.select(*[F.col(c).cast(SCHEMAS["points_ledger"][c].dataType) for c in LEDGER_COLS])


def campaign_replay(spark: SparkSession, root: str, batches: int = 2, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or fresh_dir(spark, "campaign-replay")
    staff, scores, ledger, products, activities, settings, scans, refund_req, marks = [
        read_table(spark, root, n) for n in ("staff", "quiz_scores", "points_ledger", "reward_products",
                                             "campaign_activities", "app_settings", "scan_requests",
                                             "refund_requests", "stage_marks")]
    windows = _window_bounds(spark, [(marks, "marked_at"), (scans, "scanned_at"),
                                     (refund_req, "requested_at")], batches)
    for i, (lo, hi) in enumerate(windows):
        last = i == len(windows) - 1
        step = os.path.join(out_dir, f"window={i:04d}")
        # Stage marks: scores change, the completion bonus may be granted.
        ev = imports.stage_mark_events(marks.filter(_in("marked_at", lo, hi, last)), staff)
        applied = imports.apply_stage_passes(ev.filter(F.col("pre").isNull()), scores, ledger)
        scores = sinks.write_table(imports.new_scores_snapshot(scores, applied["targets"]), step, "quiz_scores")
        rows = imports.bonus_rows(applied["bonus"].join(applied["events"].select("seq", "at"), "seq"), staff)
        ledger = sinks.write_table(ledger.unionByName(_appended(rows, ledger)), step, "ledger_after_marks")
        # Activity scans under the cap.
        awards = admission.award_activity_points(scans.filter(_in("scanned_at", lo, hi, last)), staff,
                                                 activities, ledger, settings)
        awards = sinks.write_table(awards, step, "awards")
        rows = awards.filter(F.col("outcome") == "awarded").select(
            F.col("scanned_at").alias("created_at"), "user_id", "employee_id", "user_name",
            F.lit(0).cast("bigint").alias("product_id"), F.col("item_name").alias("product_name"), "points",
            F.lit(SUCCESS).alias("status"), F.lit(ACTIVITY).alias("type"),
            F.format_string(AWARD_REMARK, F.col("item_name")).alias("remark"),
            F.col("operator_id").cast("bigint"), F.col("seq").alias("_order"))
        ledger = sinks.write_table(ledger.unionByName(_appended(rows, ledger)), step, "ledger_after_awards")
        # Redemptions by stock and spendable points.
        redeemed = admission.redeem_products(scans.filter(_in("scanned_at", lo, hi, last)), staff, products,
                                             scores, ledger)
        redeemed = sinks.write_table(redeemed, step, "redemptions")
        stock = admission.remaining_stock(products, redeemed)
        products = sinks.write_table(
            products.join(stock.withColumnRenamed("stock", "_s"), products.id == stock.product_id)
            .select(*[F.col("_s").alias("stock") if c == "stock" else products[c] for c in products.columns]),
            step, "reward_products")
        rows = redeemed.filter(F.col("outcome") == "redeemed").select(
            F.col("scanned_at").alias("created_at"), "user_id", "employee_id", "user_name", "product_id",
            F.col("item_name").alias("product_name"), F.col("price").alias("points"),
            F.lit(SUCCESS).alias("status"), F.lit(REDEEM).alias("type"), F.lit(REDEEM_REMARK).alias("remark"),
            F.col("operator_id").cast("bigint"), F.col("seq").alias("_order"))
        ledger = sinks.write_table(ledger.unionByName(_appended(rows, ledger)), step, "ledger_after_redemptions")
        # Refunds flip rows and return stock.
        outcomes = sinks.write_table(refunds.refund_outcomes(refund_req.filter(_in("requested_at", lo, hi, last)),
                                                             ledger), step, "refunds")
        ledger = sinks.write_table(refunds.apply_refunds(ledger, outcomes), step, "points_ledger")
        products = sinks.write_table(refunds.returned_stock(products, outcomes), step, "reward_products_final")
    sinks.write_table(refresh_balances(staff, ledger), out_dir, "staff")
    return point_balances(staff, ledger)
