"""Streamed refunds equal those applied at once, however they arrive, and after restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from helpers import data_dir, rows_of
from pointsmith.operators import refunds
from pointsmith.operators.balances import point_balances
from pointsmith.sources.tables import read_tables
from pointsmith.streaming.refunds import stream_refunds


def newest(spark, out, table):
    return spark.read.parquet(f"{out}/{table}/{max(os.listdir(f'{out}/{table}'))}")


@pytest.mark.parametrize("backwards", [False, True])
def test_refund_stream_equals_refunds_applied_at_once(spark, tmp_path, backwards):
    landing, out = f"{tmp_path}/landing", f"{tmp_path}/out"
    requests, staff, products, ledger = read_tables(spark, data_dir("odd"), "refund_requests", "staff", "reward_products", "points_ledger")
    # Every row is asked for once more, later on, so that repeats fall into other micro-batches.
    again = requests.withColumn("seq", F.col("seq") + requests.agg(F.max("seq")).scalar())
    requests = requests.unionByName(again)
    outcomes = refunds.refund_outcomes(requests, ledger)
    last = requests.agg(F.max("seq")).first()[0]
    parts = [requests.filter(F.floor(3 * F.col("seq") / (last + 1)) == i) for i in range(3)]
    if backwards:
        parts.reverse()

    def run():
        return rows_of(stream_refunds(spark, landing, staff, products, ledger, out))

    def check(got):
        want = refunds.apply_refunds(ledger, outcomes)
        assert got == rows_of(outcomes.select("seq", "ledger_id", "outcome", "user_id", "points"))
        assert rows_of(newest(spark, out, "stock")) == rows_of(refunds.returned_stock(products, outcomes))
        assert rows_of(newest(spark, out, "balances")) == rows_of(point_balances(staff, want))
        assert rows_of(spark.read.parquet(f"{out}/points_ledger")) == rows_of(want)

    parts[0].coalesce(1).write.parquet(landing)
    run()
    for part in parts[1:]:
        part.coalesce(1).write.mode("append").parquet(landing)
    check(run())
    # Without the mark that the last micro-batch ended, a restart replays it.
    commits = f"{out}/_checkpoints/refunds/commits"
    end = max((c for c in os.listdir(commits) if c.isdigit()), key=int)
    for name in (end, f".{end}.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.remove(f"{commits}/{name}")
    check(run())
