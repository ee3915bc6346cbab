"""The stored roll-up of the ledger, the dashboard that it feeds, and percentiles from value counts."""

from __future__ import annotations

import datetime
import json
import os
import random

import pytest

from helpers import data_dir, duck, normalise, rows_of, sql_rows
from pointsmith.operators import reports, rollup
from pointsmith.operators.requestlog import exact_percentiles
from pointsmith.plans import maintenance, state
from pointsmith.sources.tables import SCHEMAS

LISTS = {
    "points_distribution": reports.POINTS_DISTRIBUTION_SQL, "type_stats": reports.TYPE_STATS_SQL,
    "today_stats": reports.TODAY_STATS_SQL, "daily_trend": reports.DAILY_TREND_SQL,
    "office_stats": reports.OFFICE_STATS_SQL, "activity_ranking": reports.ACTIVITY_RANKING_SQL,
    "product_ranking": reports.PRODUCT_RANKING_SQL,
}
HEADLINES = [reports.TOTAL_MEMBERS_SQL, reports.PARTICIPATED_USERS_SQL, reports.ALL_PASSED_USERS_SQL,
             reports.AVG_PASSED_QUIZZES_SQL, reports.LEDGER_TOTALS_SQL, reports.ZERO_POINTS_USERS_SQL]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_figure_of_the_dashboard_matches_sql(spark, tmp_path, scale):
    root, con = data_dir(scale), duck(data_dir(scale))
    row = maintenance.dashboard_report(spark, root, out_dir=str(tmp_path)).first()
    for name, sql in LISTS.items():
        cols, want = sql_rows(con, sql)
        got = sorted((normalise(r) for r in row[name]), key=repr)
        assert got == want and (not got or row[name][0].__fields__ == cols), name
    for sql in HEADLINES:
        cols, want = sql_rows(con, sql)
        assert [tuple(normalise(row[c]) for c in cols)] == want
    assert row.silent_users == con.execute(f"SELECT count(*) FROM ({reports.SILENT_USERS_SQL})").fetchone()[0]
    ranks = [r.rank for r in row.activity_ranking]
    assert ranks == sorted(ranks)
    [written] = [f for f in os.listdir(tmp_path / "json") if f.endswith(".json")]
    report = json.loads((tmp_path / "json" / written).read_text("utf-8"))
    assert report["total_users"] == row.total_users
    assert [r["name"] for r in report["product_ranking"]] == [r.name for r in row.product_ranking]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_refreshed_rollup_matches_sql_and_feeds_the_dashboard(spark, tmp_path, scale):
    root, out = data_dir(scale), str(tmp_path)
    got = state.ledger_rollup_refresh(spark, root, out_dir=out)
    want = sql_rows(duck(root), rollup.LEDGER_ROLLUP_REFRESH_SQL)
    assert (got.columns, rows_of(got)) == want
    # A run that is started again changes nothing more.
    assert rows_of(state.ledger_rollup_refresh(spark, root, out_dir=out)) == want[1]
    figures = spark.read.parquet(f"{out}/ledger_figures").first()
    stored = maintenance.dashboard_report(spark, root, f"{out}/report", rollup_path=f"{out}/ledger_rollup").first()
    refunded = reports.ledger_totals(spark.read.parquet(f"{out}/points_ledger")).first()
    for name in refunded.__fields__:
        assert figures[name] == stored[name] == refunded[name]


def test_only_days_with_refunds_are_rolled_up_again(spark, tmp_path):
    """Made-up rows, one a day, of which one is refunded."""
    day = datetime.datetime(2026, 3, 2, 9)
    rows = [(i, day + datetime.timedelta(days=i), 1, "E1", "Test", 0, "x", i, "success", "activity", "", 0) for i in range(5)]
    spark.createDataFrame(rows, SCHEMAS["points_ledger"]).write.parquet(f"{tmp_path}/in/points_ledger.parquet")
    requests = spark.createDataFrame([(1, day, "entry", 3, 7)], SCHEMAS["refund_requests"])
    requests.write.parquet(f"{tmp_path}/in/refund_requests.parquet")
    path = str(tmp_path / "out" / "ledger_rollup")
    rollup.write_days(rollup.roll_up(spark.createDataFrame(rows, SCHEMAS["points_ledger"])), path)
    before = {d: os.listdir(f"{path}/{d}") for d in os.listdir(path) if d.startswith("day=")}
    got = state.ledger_rollup_refresh(spark, f"{tmp_path}/in", out_dir=f"{tmp_path}/out").collect()
    assert sorted((r.day.day, r.success_count, r.refund_count, r.total_points) for r in got) == [
        (2, 1, 0, 0), (3, 1, 0, 1), (4, 1, 0, 2), (5, 0, 1, 0), (6, 1, 0, 4)]
    assert {d for d in before if before[d] != os.listdir(f"{path}/{d}")} == {"day=2026-03-05"}


def test_percentiles_of_ties_and_long_tails(spark):
    """Made-up latencies: one value half a million times, many different ones, a key without a name and one without values."""
    rng = random.Random(4)
    values = {"many": [rng.expovariate(0.01) for _ in range(3000)], None: [2.0, 1.0, 2.0], "one": [7.5]}
    rows = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs] + [("none", None)], "k string, v double")
    ties = spark.range(500_000).selectExpr("'ties' AS k", "IF(id < 5000, 9.0D, 3.0D) AS v")
    fractions = {"p0": (0, 1), "p50": (1, 2), "p99": (99, 100), "p999": (999, 1000)}
    got = {r.k: tuple(r)[1:] for r in exact_percentiles(rows.unionByName(ties), "k", "v", fractions).collect()}
    want = {k: (len(v), *(sorted(v)[len(v) * a // b] for a, b in fractions.values())) for k, v in values.items()}
    assert got == want | {"ties": (500_000, 3.0, 3.0, 9.0, 9.0)}
