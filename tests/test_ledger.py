"""The stored ledger: rows appended by several runs, and days that refunds rewrite."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from helpers import data_dir, duck, rows_of, sql_rows
from pointsmith.operators import refunds
from pointsmith.plans import state
from pointsmith.sources import sinks
from pointsmith.sources.tables import SCHEMAS, read_table

DAY = datetime.datetime(2026, 3, 2, 9)


def entries(spark, first, n):
    """Made-up ledger rows, one a day."""
    rows = [(i, DAY + datetime.timedelta(days=i - first), 1, "E1", "Test", 0, "x", i, "success", "activity", "", 0)
            for i in range(first, first + n)]
    return spark.createDataFrame(rows, SCHEMAS["points_ledger"])


def test_runs_add_to_each_other_and_a_retry_replaces_its_own_rows(spark, tmp_path):
    ledger, out = entries(spark, 1, 5), str(tmp_path)

    def append(run, n):
        rows = entries(spark, 100, n).withColumn("_order", F.col("id")).drop("id")
        return sorted(r.id for r in sinks.append_ledger(ledger, rows, out, run=run).collect())

    assert append("monday", 3) == [6, 7, 8]
    assert append("tuesday", 2) == [9, 10]
    assert append("tuesday", 1) == [9]
    assert append("none", 0) == []
    assert sorted(r.id for r in sinks.with_appended(ledger, out, "wednesday").collect()) == list(range(1, 10))
    assert sorted(r.id for r in sinks.with_appended(ledger, out, "tuesday").collect()) == list(range(1, 9))


def test_a_second_grant_run_finds_those_of_the_first(spark, out_root):
    root, out = data_dir("sf0.001"), f"{out_root}/two-grants"
    granted = state.initial_points_grant(spark, root, out_dir=out, run="monday").filter("granted").count()
    assert granted > 0
    assert state.initial_points_grant(spark, root, out_dir=out, run="tuesday").filter("granted").isEmpty()
    assert sinks.with_appended(read_table(spark, root, "points_ledger").limit(0), out, "wednesday").count() == granted


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_restated_figures_equal_sql_and_the_rewritten_ledger(spark, out_root, scale):
    root, out = data_dir(scale), f"{out_root}/restated-{scale}"
    got = rows_of(state.refund_restatement(spark, root, out_dir=out))
    assert got and got == sql_rows(duck(root), refunds.REFUND_RESTATEMENT_SQL)[1]
    ledger = read_table(spark, root, "points_ledger")
    want = refunds.apply_refunds(ledger, refunds.refund_outcomes(read_table(spark, root, "refund_requests"), ledger))
    stored = spark.read.parquet(f"{out}/points_ledger").select(*ledger.columns)
    assert rows_of(stored) == rows_of(want)
    # A run that is started again changes nothing more.
    assert rows_of(state.refund_restatement(spark, root, out_dir=out)) == got
    assert rows_of(spark.read.parquet(f"{out}/points_ledger").select(*ledger.columns)) == rows_of(want)


def test_only_days_with_refunds_are_rewritten(spark, tmp_path):
    out = str(tmp_path)
    requests = [(1, DAY, "entry", 3, 7), (2, DAY, "entry", 3, 7), (3, DAY, "activity", 99, 7)]
    entries(spark, 1, 6).write.parquet(f"{out}/in/points_ledger.parquet")
    spark.createDataFrame(requests, SCHEMAS["refund_requests"]).write.parquet(f"{out}/in/refund_requests.parquet")
    path = f"{out}/out/points_ledger"
    sinks.write_partitioned_ledger(entries(spark, 1, 6), path)

    def files():
        return {d: sorted(os.listdir(f"{path}/{d}")) for d in os.listdir(path) if d.startswith("day=")}

    before = files()
    assert sinks.days_of(spark, path, spark.createDataFrame([(3,), (99,)], "id bigint")) == [datetime.date(2026, 3, 4)]
    got = state.refund_restatement(spark, f"{out}/in", out_dir=f"{out}/out").collect()
    assert [tuple(r) for r in got] == [(datetime.date(2026, 3, 4), "activity", 1, 1, 0, 3, 0)]
    after = files()
    assert {d for d in before if before[d] != after[d]} == {"day=2026-03-04"} and before.keys() == after.keys()
