"""State-changing jobs: grants, balance refresh and repair, refunds, deletions and patches.

Each job writes the snapshots it changes under ``out_dir`` (a fresh folder
beneath the shared checkpoint folder by default) and returns its per-row
result, read back from what it wrote.
"""

from __future__ import annotations

import datetime
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointsmith.operators import balances, grants, refunds, rollup
from pointsmith.operators.common import members as live_members
from pointsmith.session import fresh_dir
from pointsmith.sources import sinks
from pointsmith.sources.tables import read_table


def completion_bonus_grant(spark: SparkSession, root: str, out_dir: str | None = None, run: str = "first") -> DataFrame:
    """Grant the bonus. A later ``run`` in the same ``out_dir`` sees the grants of those before and adds to them."""
    out_dir = out_dir or fresh_dir(spark, "completion-bonus")
    staff, scores, ledger = [read_table(spark, root, n) for n in ("staff", "quiz_scores", "points_ledger")]
    ledger = sinks.with_appended(ledger, out_dir, run)
    rows = grants.completion_bonus_rows(staff, scores, ledger)
    appended = sinks.append_ledger(ledger, rows, out_dir, run=run)
    granted = appended.select("user_id").distinct()
    sinks.write_table(balances.refresh_users(staff, ledger.unionByName(appended), granted), out_dir, "staff")
    return appended.select("user_id", "employee_id", "points")


def initial_points_grant(spark: SparkSession, root: str, points: int = 50, operator_id: int = 0,
                         out_dir: str | None = None, run: str = "first") -> DataFrame:
    """Grant initial points. A later ``run`` in the same ``out_dir`` sees the grants of those before and adds to them."""
    out_dir = out_dir or fresh_dir(spark, "initial-points")
    staff, ledger = [read_table(spark, root, n) for n in ("staff", "points_ledger")]
    ledger = sinks.with_appended(ledger, out_dir, run)
    plan = sinks.write_table(grants.initial_points_plan(staff, ledger, points), out_dir, "plan")
    at = grants.newest_time(ledger)
    appended = sinks.append_ledger(ledger, grants.initial_points_rows(plan, points, at, operator_id), out_dir, run=run)
    granted = appended.select("user_id").distinct()
    sinks.write_table(balances.refresh_users(staff, ledger.unionByName(appended), granted), out_dir, "staff")
    sinks.write_table(plan.agg(F.count_if("granted").alias("granted"),
                               F.count_if(~F.col("granted")).alias("skipped")), out_dir, "counts")
    return plan.select(F.col("id").alias("user_id"), "employee_id", "granted")


def balance_refresh(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or fresh_dir(spark, "balance-refresh")
    staff, ledger = [read_table(spark, root, n) for n in ("staff", "points_ledger")]
    snap = sinks.write_table(balances.refresh_balances(staff, ledger), out_dir, "staff")
    return balances.balance_refresh_view(snap)


def balance_reconcile(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or fresh_dir(spark, "balance-reconcile")
    staff, ledger = [read_table(spark, root, n) for n in ("staff", "points_ledger")]
    diff, repaired = balances.reconcile_balances(staff, ledger)
    diff = sinks.write_table(diff, out_dir, "differences")
    sinks.write_table(repaired, out_dir, "staff")
    members = live_members(staff).count()
    fixed = diff.count()
    spark.createDataFrame([(fixed, members - fixed)], "fixed bigint, unchanged bigint").write.mode("overwrite").parquet(
        f"{out_dir}/counts")
    return diff


def refund_apply(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or fresh_dir(spark, "refund-apply")
    requests, ledger, products, staff = [read_table(spark, root, n) for n in (
        "refund_requests", "points_ledger", "reward_products", "staff")]
    outcomes = sinks.write_table(refunds.refund_outcomes(requests, ledger), out_dir, "outcomes")
    new_ledger = sinks.write_table(refunds.apply_refunds(ledger, outcomes), out_dir, "points_ledger")
    sinks.write_table(refunds.returned_stock(products, outcomes), out_dir, "reward_products")
    touched = outcomes.filter(F.col("outcome") == "refunded").select("user_id").distinct()
    sinks.write_table(balances.refresh_users(staff, new_ledger, touched), out_dir, "staff")
    return outcomes.select("seq", "ledger_id", "outcome")


def refund_restatement(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Refund requests applied to a ledger kept by day: the figures by day and type that they change.

    ``out_dir`` holds the ledger; it is laid out there first if it is missing. Only the days with
    refunds are read in full and written again. Outcomes and figures are stored before any day is
    touched, so a run that broke off goes on from them when it is started again.
    """
    out_dir = out_dir or fresh_dir(spark, "refund-restatement")
    path, requests = os.path.join(out_dir, "points_ledger"), read_table(spark, root, "refund_requests")
    if not sinks.is_complete(spark, path):
        sinks.write_partitioned_ledger(read_table(spark, root, "points_ledger"), path)
    if not sinks.is_complete(spark, os.path.join(out_dir, "restated")):
        asked = sinks.read_days(spark, path, sinks.days_of(spark, path, requests.select(F.col("ledger_id").alias("id"))))
        outcomes = sinks.write_table(refunds.refund_outcomes(requests, asked), out_dir, "outcomes")
        before = sinks.read_days(spark, path, _refunded_days(outcomes))
        sinks.write_table(refunds.restated_days(outcomes, before), out_dir, "restated")
    outcomes = spark.read.parquet(os.path.join(out_dir, "outcomes"))
    days = sinks.read_days(spark, path, _refunded_days(outcomes))
    sinks.replace_days(refunds.apply_refunds(days, outcomes), path)
    return spark.read.parquet(os.path.join(out_dir, "restated"))


def ledger_rollup_refresh(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Refunds applied to a stored ledger, and its roll-up brought up to date on the days that they change.

    ``out_dir`` holds both by day; what is missing is laid out first. The dashboard's ledger figures are
    written beside them, from the roll-up alone. A run that is started again gives the same result.
    """
    out_dir = out_dir or fresh_dir(spark, "ledger-rollup")
    ledger, path = os.path.join(out_dir, "points_ledger"), os.path.join(out_dir, "ledger_rollup")
    if not sinks.is_complete(spark, path):
        rollup.write_days(rollup.roll_up(read_table(spark, root, "points_ledger")), path)
    days = [r.day for r in refund_restatement(spark, root, out_dir).select("day").distinct().collect()]
    rollup.write_days(rollup.roll_up(sinks.read_days(spark, ledger, days)), path, only=True)
    by_day = rollup.read_days(spark, path)
    sinks.write_table(rollup.ledger_figures(by_day), out_dir, "ledger_figures")
    return by_day


def _refunded_days(outcomes: DataFrame) -> list[datetime.date]:
    rows = outcomes.filter(F.col("outcome") == "refunded").select(F.to_date("created_at").alias("day")).distinct()
    return [r.day for r in rows.collect()]
