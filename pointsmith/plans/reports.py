"""Report jobs: read a folder of campaign tables and return one report.

Each job takes ``(spark, root)`` where ``root`` holds one Parquet table per
name (``staff.parquet``, ``points_ledger.parquet``, ...). Jobs are lazy: they
return a DataFrame plan and leave the action to the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pointsmith.operators import balances, listing, progress, reports, requestlog
from pointsmith.session import fresh_dir
from pointsmith.sources.tables import read_table


def _t(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def point_balances(spark: SparkSession, root: str) -> DataFrame:
    staff, ledger = _t(spark, root, "staff", "points_ledger")
    return balances.point_balances(staff, ledger)


def quiz_points(spark: SparkSession, root: str) -> DataFrame:
    staff, scores = _t(spark, root, "staff", "quiz_scores")
    return balances.quiz_points(staff, scores)


def spendable_balances(spark: SparkSession, root: str) -> DataFrame:
    staff, scores, ledger = _t(spark, root, "staff", "quiz_scores", "points_ledger")
    return balances.spendable_balances(staff, scores, ledger)


def balance_audit(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Members whose cached points disagree with their cached parts; pass and fail counts are written."""
    out_dir = out_dir or fresh_dir(spark, "balance-audit")
    (staff,) = _t(spark, root, "staff")
    balances.audit_counts(staff).write.mode("overwrite").parquet(f"{out_dir}/counts")
    return balances.audit_balances(staff)


def passed_count_per_user(spark: SparkSession, root: str) -> DataFrame:
    staff, scores = _t(spark, root, "staff", "quiz_scores")
    return progress.passed_count_per_user(staff, scores)


def score_matrix(spark: SparkSession, root: str) -> DataFrame:
    staff, scores = _t(spark, root, "staff", "quiz_scores")
    return progress.score_matrix(staff, scores)


def leaderboard(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    staff, scores = _t(spark, root, "staff", "quiz_scores")
    return progress.leaderboard(staff, scores, k)


def user_profiles(spark: SparkSession, root: str) -> DataFrame:
    staff, scores = _t(spark, root, "staff", "quiz_scores")
    return progress.user_profiles(staff, scores)


def points_detail(spark: SparkSession, root: str) -> DataFrame:
    staff, scores, ledger, settings = _t(spark, root, "staff", "quiz_scores", "points_ledger",
                                         "app_settings")
    return progress.points_detail(staff, scores, ledger, settings)


def total_members(spark: SparkSession, root: str) -> DataFrame:
    return reports.total_members(*_t(spark, root, "staff"))


def live_members(spark: SparkSession, root: str) -> DataFrame:
    return reports.live_members(*_t(spark, root, "staff"))


def participated_users(spark: SparkSession, root: str) -> DataFrame:
    return reports.participated_users(*_t(spark, root, "quiz_scores"))


def all_passed_users(spark: SparkSession, root: str) -> DataFrame:
    return reports.all_passed_users(*_t(spark, root, "quiz_scores"))


def avg_passed_quizzes(spark: SparkSession, root: str) -> DataFrame:
    return reports.avg_passed_quizzes(*_t(spark, root, "quiz_scores"))


def participation_rate(spark: SparkSession, root: str) -> DataFrame:
    return reports.participation_rate(*_t(spark, root, "staff", "quiz_scores"))


def ledger_totals(spark: SparkSession, root: str) -> DataFrame:
    return reports.ledger_totals(*_t(spark, root, "points_ledger"))


def zero_points_users(spark: SparkSession, root: str) -> DataFrame:
    return reports.zero_points_users(*_t(spark, root, "staff"))


def points_distribution(spark: SparkSession, root: str) -> DataFrame:
    return reports.points_distribution(*_t(spark, root, "staff"))


def type_stats(spark: SparkSession, root: str) -> DataFrame:
    return reports.type_stats(*_t(spark, root, "points_ledger"))


def type_reach_approx(spark: SparkSession, root: str) -> DataFrame:
    return reports.type_reach_approx(*_t(spark, root, "points_ledger"))


def today_stats(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    return reports.today_stats(*_t(spark, root, "points_ledger"), as_of=as_of)


def daily_trend(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    return reports.daily_trend(*_t(spark, root, "points_ledger"), as_of=as_of)


def type_cards(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    return reports.type_cards(*_t(spark, root, "points_ledger"), as_of=as_of)


def office_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.office_counts(*_t(spark, root, "staff"))


def office_stats(spark: SparkSession, root: str) -> DataFrame:
    return reports.office_stats(*_t(spark, root, "staff"))


def top_offices(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return reports.top_offices(*_t(spark, root, "staff"), k=k)


def activity_ranking(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return reports.activity_ranking(*_t(spark, root, "points_ledger"), k=k)


def product_ranking(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return reports.product_ranking(*_t(spark, root, "points_ledger"), k=k)


def silent_users(spark: SparkSession, root: str) -> DataFrame:
    return reports.silent_users(*_t(spark, root, "staff", "points_ledger"))


def admin_stats_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.admin_stats(*_t(spark, root, "staff", "quiz_scores", "points_ledger", "app_settings"))


def user_search(spark: SparkSession, root: str, term: str = "明") -> DataFrame:
    return listing.user_search(*_t(spark, root, "staff"), term=term)


def ledger_search(spark: SparkSession, root: str, term: str = "", status: str = "success",
                  type_: str = "redeem") -> DataFrame:
    return listing.ledger_search(*_t(spark, root, "points_ledger"), term=term, status=status, type_=type_)


def user_history(spark: SparkSession, root: str) -> DataFrame:
    return listing.user_history(*_t(spark, root, "points_ledger"))


def ledger_page(spark: SparkSession, root: str, page: int = 3, size: int = 50) -> DataFrame:
    return listing.ledger_page(*_t(spark, root, "points_ledger"), page=page, size=size)


def catalog_listing(spark: SparkSession, root: str, active_only: bool = False) -> DataFrame:
    return listing.catalog_listing(*_t(spark, root, "reward_products", "campaign_activities"),
                                   active_only=active_only)


def settings_view(spark: SparkSession, root: str) -> DataFrame:
    return listing.settings_view(*_t(spark, root, "app_settings"))


def stage_open_status(spark: SparkSession, root: str) -> DataFrame:
    return listing.stage_open_status(*_t(spark, root, "stage_marks", "app_settings"))


def outcome_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return requestlog.outcome_breakdown(*_t(spark, root, "request_log"))


def latency_summary(spark: SparkSession, root: str) -> DataFrame:
    return requestlog.latency_summary(*_t(spark, root, "request_log"))


def latency_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return requestlog.latency_percentiles_approx(*_t(spark, root, "request_log"))


def top_errors(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    return requestlog.top_errors(*_t(spark, root, "request_log"), k=k)


def load_test_report(spark: SparkSession, root: str) -> DataFrame:
    return requestlog.load_test_report(*_t(spark, root, "request_log"))


def points_liability_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.points_liability_trend(*_t(spark, root, "points_ledger"))


def member_score_page(spark: SparkSession, root: str, term: str = "", page: int = 1, size: int = 20) -> DataFrame:
    return listing.member_score_page(*_t(spark, root, "staff", "quiz_scores"), term=term, page=page, size=size)


def overspend_audit(spark: SparkSession, root: str) -> DataFrame:
    return balances.overspent_redemptions(*_t(spark, root, "points_ledger"))
