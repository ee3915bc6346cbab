"""Completion bonus, initial points, refunds and balance rules on small hand-built tables.

People, names and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime

from helpers import data_dir, rows_of

from pointsmith.operators import balances, refunds, reports
from pointsmith.operators.listing import clamp_page
from pointsmith.sources.tables import SCHEMAS

T0 = datetime.datetime(2026, 3, 2, 9, 0, 0)


def staff_df(spark, people):
    rows = [(i, T0, T0, None, emp, name, False, 0, pts, 0, 0, 0, init, "")
            for i, emp, name, pts, init in people]
    return spark.createDataFrame(rows, SCHEMAS["staff"])


def scores_df(spark, rows):
    return spark.createDataFrame([(i, T0, T0, None, u, "E", stage, score) for i, u, stage, score in rows],
                                 SCHEMAS["quiz_scores"])


def ledger_df(spark, rows):
    out = [(i, T0, u, "E1", "Test", 0, "x", pts, status, type_, "", 0) for i, u, pts, status, type_ in rows]
    return spark.createDataFrame(out, SCHEMAS["points_ledger"])


def five_passes(spark, stages=(1, 2, 3, 4, 5), user=1):
    return scores_df(spark, [(n, user, s, 100) for n, s in enumerate(stages, start=1)])


def test_refresh_makes_cache_equal_the_ledger(spark):
    staff = staff_df(spark, [(1, "E1", "Test", 0, 10)])
    ledger = ledger_df(spark, [(1, 1, 10, "success", "initial")])
    diff, repaired = balances.reconcile_balances(staff, ledger)
    assert diff.first().new_points == 10
    assert repaired.first().points == 10
    assert balances.reconcile_balances(repaired, ledger)[0].count() == 0


def test_second_refund_of_one_row_is_rejected_and_stock_rises_once(spark):
    ledger = spark.createDataFrame([(1, T0, 1, "E1", "Test", 7, "cup", 10, "success", "redeem", "", 0)],
                                   SCHEMAS["points_ledger"])
    req = spark.createDataFrame([(1, T0, "entry", 1, 9), (2, T0, "entry", 1, 9), (3, T0, "activity", 1, 9),
                                 (4, T0, "entry", 99, 9)], SCHEMAS["refund_requests"])
    out = {r.seq: r.outcome for r in refunds.refund_outcomes(req, ledger).collect()}
    assert out == {1: "refunded", 2: "not_successful", 3: "wrong_type", 4: "not_found"}
    products = spark.createDataFrame([(7, T0, T0, None, "cup", "", "", 10, 3, True, 0)],
                                     SCHEMAS["reward_products"])
    stock = refunds.returned_stock(products, refunds.refund_outcomes(req, ledger)).first().stock
    assert stock == 4
    assert refunds.apply_refunds(ledger, refunds.refund_outcomes(req, ledger)).first().status == "refunded"


def test_point_buckets(spark):
    staff = staff_df(spark, [(i, f"E{i}", "T", p, 0) for i, p in enumerate([0, 20, 21, 180, 181, -1], 1)])
    got = {r["label"]: (r["count"], r["position"]) for r in reports.points_distribution(staff).collect()}
    assert got == {"0分": (1, 1), "1-20分": (1, 2), "21-50分": (1, 3), "101-180分": (1, 5), "180分以上": (2, 6)}


def test_page_arguments_are_corrected():
    assert clamp_page(0, 101) == (1, 20)
    assert clamp_page(3, 100) == (3, 100)


def test_campaign_replay_keeps_stock_and_balances_consistent(spark, out_root):
    from pointsmith.plans.replay import campaign_replay
    root = data_dir("odd")
    out = f"{out_root}/replay-odd"
    balances_df = campaign_replay(spark, root, batches=2, out_dir=out)
    live = spark.read.parquet(f"{root}/staff.parquet").filter("deleted_at IS NULL").count()
    assert balances_df.count() == live
    assert balances_df.filter("available_points < 0").count() == 0
    stock = spark.read.parquet(f"{out}/window=0001/reward_products_final")
    assert stock.filter("stock < 0 AND deleted_at IS NULL").count() == 0


def test_appended_rows_land_in_their_date_partition(spark, out_root):
    import os
    from pointsmith.sources import sinks
    ledger = ledger_df(spark, [(5, 1, 10, "success", "activity")])
    late = datetime.datetime(2026, 3, 1, 23, 59, 0)
    rows = spark.createDataFrame([(late, 1, "E1", "Test", 0, "x", 3, "success", "quiz", "", 0, 7),
                                  (T0, 1, "E1", "Test", 0, "x", 4, "success", "quiz", "", 0, 8)],
                                 "created_at timestamp_ntz, user_id bigint, employee_id string, user_name string, "
                                 "product_id bigint, product_name string, points bigint, status string, type string, "
                                 "remark string, operator_id bigint, _order bigint")
    out = f"{out_root}/appends"
    appended = sinks.append_ledger(ledger, rows, out)
    assert sorted((r.id, r.points) for r in appended.collect()) == [(6, 3), (7, 4)]
    days = sorted(d for d in os.listdir(os.path.join(out, "ledger_appends", "run=first")) if d.startswith("day="))
    assert days == ["day=2026-03-01", "day=2026-03-02"]


def test_refresh_twice_gives_the_same_table(spark):
    from pointsmith.sources.tables import read_table
    root = data_dir("odd")
    staff, ledger = read_table(spark, root, "staff"), read_table(spark, root, "points_ledger")
    once = balances.refresh_balances(staff, ledger)
    twice = balances.refresh_balances(once, ledger)
    assert rows_of(once) == rows_of(twice)
    assert once.columns == staff.columns


def test_refund_remarks_name_the_operator(spark):
    ledger = spark.createDataFrame([(1, T0, 1, "E1", "Test", 0, "walk", 10, "success", "activity", "", 0),
                                    (2, T0, 1, "E1", "Test", 7, "cup", 10, "success", "redeem", "", 0)],
                                   SCHEMAS["points_ledger"])
    req = spark.createDataFrame([(1, T0, "activity", 1, 42), (2, T0, "entry", 2, 43)], SCHEMAS["refund_requests"])
    out = refunds.apply_refunds(ledger, refunds.refund_outcomes(req, ledger))
    got = {r.id: (r.status, r.remark) for r in out.collect()}
    assert got == {1: ("refunded", "activity points taken back by operator 42"), 2: ("refunded", "entry reversed by operator 43")}
