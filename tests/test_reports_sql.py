"""Every read-side report equals its SQL statement, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import data_dir, duck, rows_of, sql_rows
from pointsmith.operators import balances, listing, progress, reports, requestlog
from pointsmith.operators.common import page_by_rank
from pointsmith.plans import reports as jobs
from pointsmith.plans import state

CASES = {
    "point_balances": (jobs.point_balances, balances.POINT_BALANCES_SQL),
    "quiz_points": (jobs.quiz_points, balances.QUIZ_POINTS_SQL),
    "spendable_balances": (jobs.spendable_balances, balances.SPENDABLE_BALANCES_SQL),
    "balance_audit": (jobs.balance_audit, balances.BALANCE_AUDIT_SQL),
    "passed_count_per_user": (jobs.passed_count_per_user, progress.PASSED_COUNT_PER_USER_SQL),
    "score_matrix": (jobs.score_matrix, progress.SCORE_MATRIX_SQL),
    "leaderboard": (jobs.leaderboard, progress.LEADERBOARD_SQL),
    "user_profiles": (jobs.user_profiles, progress.USER_PROFILES_SQL),
    "points_detail": (jobs.points_detail, progress.POINTS_DETAIL_SQL),
    "total_members": (jobs.total_members, reports.TOTAL_MEMBERS_SQL),
    "live_members": (jobs.live_members, reports.LIVE_MEMBERS_SQL),
    "participated_users": (jobs.participated_users, reports.PARTICIPATED_USERS_SQL),
    "all_passed_users": (jobs.all_passed_users, reports.ALL_PASSED_USERS_SQL),
    "avg_passed_quizzes": (jobs.avg_passed_quizzes, reports.AVG_PASSED_QUIZZES_SQL),
    "participation_rate": (jobs.participation_rate, reports.PARTICIPATION_RATE_SQL),
    "ledger_totals": (jobs.ledger_totals, reports.LEDGER_TOTALS_SQL),
    "zero_points_users": (jobs.zero_points_users, reports.ZERO_POINTS_USERS_SQL),
    "points_distribution": (jobs.points_distribution, reports.POINTS_DISTRIBUTION_SQL),
    "type_stats": (jobs.type_stats, reports.TYPE_STATS_SQL),
    "today_stats": (jobs.today_stats, reports.TODAY_STATS_SQL),
    "daily_trend": (jobs.daily_trend, reports.DAILY_TREND_SQL),
    "type_cards": (jobs.type_cards, reports.TYPE_CARDS_SQL),
    "office_counts": (jobs.office_counts, reports.OFFICE_COUNTS_SQL),
    "office_stats": (jobs.office_stats, reports.OFFICE_STATS_SQL),
    "top_offices": (jobs.top_offices, reports.TOP_OFFICES_SQL),
    "activity_ranking": (jobs.activity_ranking, reports.ACTIVITY_RANKING_SQL),
    "product_ranking": (jobs.product_ranking, reports.PRODUCT_RANKING_SQL),
    "silent_users": (jobs.silent_users, reports.SILENT_USERS_SQL),
    "admin_stats_report": (jobs.admin_stats_report, reports.ADMIN_STATS_SQL),
    "points_liability_trend": (jobs.points_liability_trend, reports.POINTS_LIABILITY_TREND_SQL),
    "user_search": (jobs.user_search, listing.user_search_sql("明")),
    "ledger_search": (jobs.ledger_search, listing.ledger_search_sql("", "success", "redeem")),
    "user_history": (jobs.user_history, listing.USER_HISTORY_SQL),
    "overspend_audit": (jobs.overspend_audit, balances.OVERSPENT_REDEMPTIONS_SQL),
    "member_score_page": (jobs.member_score_page, listing.member_score_page_sql()),
    "ledger_page": (jobs.ledger_page, listing.ledger_page_sql(3, 50)),
    "catalog_listing": (jobs.catalog_listing, listing.catalog_listing_sql(False)),
    "settings_view": (jobs.settings_view, listing.SETTINGS_VIEW_SQL),
    "stage_open_status": (jobs.stage_open_status, listing.STAGE_OPEN_STATUS_SQL),
    "outcome_breakdown": (jobs.outcome_breakdown, requestlog.OUTCOME_BREAKDOWN_SQL),
    "latency_summary": (jobs.latency_summary, requestlog.LATENCY_SUMMARY_SQL),
    "top_errors": (jobs.top_errors, requestlog.TOP_ERRORS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, scale, name):
    job, sql = CASES[name]
    root = data_dir(scale)
    df = job(spark, root)
    cols, expected = sql_rows(duck(root), sql)
    assert df.columns == cols
    assert rows_of(df) == expected


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_refresh_and_reconcile_match_sql(spark, out_root, scale):
    root = data_dir(scale)
    con = duck(root)
    refreshed = state.balance_refresh(spark, root, out_dir=f"{out_root}/refresh-{scale}")
    assert rows_of(refreshed) == sql_rows(con, balances.BALANCE_REFRESH_SQL)[1]
    diff = state.balance_reconcile(spark, root, out_dir=f"{out_root}/reconcile-{scale}")
    assert rows_of(diff) == sql_rows(con, balances.BALANCE_RECONCILE_SQL)[1]


def test_reconcile_on_repaired_table_is_empty(spark, out_root):
    from pointsmith.sources.tables import read_table
    root = data_dir("odd")
    staff, ledger = read_table(spark, root, "staff"), read_table(spark, root, "points_ledger")
    _, repaired = balances.reconcile_balances(staff, ledger)
    again, _ = balances.reconcile_balances(repaired, ledger)
    assert again.count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_parameterised_listings_match_sql(spark, scale):
    root = data_dir(scale)
    con = duck(root)
    assert rows_of(jobs.catalog_listing(spark, root, active_only=True)) == sql_rows(
        con, listing.catalog_listing_sql(True))[1]
    assert rows_of(jobs.ledger_page(spark, root, page=0, size=500)) == sql_rows(con, listing.ledger_page_sql(0, 500))[1]
    assert rows_of(jobs.ledger_search(spark, root, term="e0%1", status="", type_="")) == sql_rows(
        con, listing.ledger_search_sql("e0%1", "", ""))[1]
    assert rows_of(jobs.user_search(spark, root, term="_0")) == sql_rows(con, listing.user_search_sql("_0"))[1]


@pytest.mark.parametrize("page,size", [(1, 100), (2, 7), (-3, 0), (10 ** 9, 100), (10 ** 30, 20)])
def test_any_page_can_be_shown(spark, page, size):
    root = data_dir("odd")
    con = duck(root)
    last = con.execute("SELECT count(*) // 100 + 1 FROM points_ledger").fetchone()[0]
    for n in (page, last):
        want = sql_rows(con, listing.ledger_page_sql(n, size))[1] if n < 10 ** 15 else []
        assert rows_of(jobs.ledger_page(spark, root, page=n, size=size)) == want
    for term in ("", "0_1", "nobody is called so"):
        want = sql_rows(con, listing.member_score_page_sql(term, page, size))[1] if page < 10 ** 15 else []
        assert rows_of(jobs.member_score_page(spark, root, term=term, page=page, size=size)) == want


def test_pages_follow_each_other_without_gaps(spark):
    """Made-up keys with many ties, read page by page."""
    keys = [0] * 50 + [3] * 5 + list(range(-40, 40, 3))
    rows = spark.createDataFrame(list(enumerate(keys)), "id bigint, key bigint")
    pages = [page_by_rank(rows, F.col("key"), [F.col("key"), F.desc("id")], n, 20).collect() for n in range(1, 7)]
    want = sorted(enumerate(keys), key=lambda r: (r[1], -r[0]))
    got = sorted((r.position, r.id, r.key, r.total) for p in pages for r in p)
    assert got == [(i, *r, len(keys)) for i, r in enumerate(want, 1)]
