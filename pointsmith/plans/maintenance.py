"""Maintenance jobs: typed loads, partitioned ledger, exports, dashboard, sign-in matching and merges."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointsmith.operators import people, reports, rollup
from pointsmith.operators.balances import point_balances
from pointsmith.operators.common import STAGES, members
from pointsmith.operators.progress import stage_flags
from pointsmith.operators.validation import validate_table
from pointsmith.session import fresh_dir
from pointsmith.sources import sinks
from pointsmith.sources.tables import STATE_TABLES, read_table

# Fixed header of the roster export: employee id, name, office, the five
# stage names, quiz, activity, initial, redeemed and available points.
ROSTER_EXPORT_HEADER = ["工号", "姓名", "办公地点", "初创(1)", "挑战(2)", "突破(3)", "上升(4)", "转型(5)",
                        "答题积分", "活动积分", "初始积分", "已兑换", "可用积分"]
# Export cells for a stage: passed, not passed (empty when there is no row).
STAGE_PASSED, STAGE_FAILED = "通过", "未通过"

# The settings that jobs read, seeded when absent: opening times (empty = not
# set) and the per-person activity points cap (0 = no cap).
DEFAULT_SETTINGS = [*((f"quiz_{stage}_open_time", "") for stage in STAGES), ("activity_points_limit", "0")]
# The default operator account seeded when no account has this employee id.
DEFAULT_ADMIN = {"employee_id": "admin", "name": "管理员"}


def typed_table_load(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or fresh_dir(spark, "typed-load")
    parts = []
    for name in STATE_TABLES:
        checked = validate_table(name, read_table(spark, root, name))
        valid = sinks.write_table(checked.filter(F.col("_reason").isNull()).drop("_reason"), out_dir,
                                  os.path.join("valid", name))
        bad = sinks.write_table(checked.filter(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason"),
                                out_dir, os.path.join("quarantine", name))
        parts.append(valid.agg(F.count(F.lit(1)).alias("rows_valid"))
                     .crossJoin(bad.agg(F.count(F.lit(1)).alias("rows_quarantined")))
                     .select(F.lit(name).alias("table_name"),
                             (F.col("rows_valid") + F.col("rows_quarantined")).alias("rows_read"),
                             "rows_valid"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", F.col("rows_read").cast("bigint"), F.col("rows_valid").cast("bigint"),
                      (F.col("rows_read") - F.col("rows_valid")).cast("bigint").alias("rows_quarantined"))


def ledger_date_partition(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or fresh_dir(spark, "ledger-by-day")
    path = os.path.join(out_dir, "points_ledger")
    sinks.write_partitioned_ledger(read_table(spark, root, "points_ledger"), path)
    # Counting per partition column needs no data columns: Spark answers from the file listing and row counts.
    return (spark.read.parquet(path).groupBy("day").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
            .select(F.col("day").cast("date").alias("day"), "rows"))


LEDGER_DATE_PARTITION_SQL = """
SELECT CAST(created_at AS DATE) AS day, CAST(count(*) AS BIGINT) AS rows FROM points_ledger GROUP BY 1
"""


def roster_export(staff: DataFrame, scores: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per member: three-state stage cells and ledger point totals, in export column order."""
    m = members(staff).select(F.col("id").alias("user_id"), "employee_id", "name", "office")
    flags = stage_flags(scores)
    bal = point_balances(staff, ledger)
    j = m.join(flags, "user_id", "left").join(bal, "user_id", "left")
    cells = [F.when(F.col(f"s{n}").isNull(), F.lit("")).when(F.col(f"s{n}") == 100, F.lit(STAGE_PASSED))
             .otherwise(F.lit(STAGE_FAILED)).alias(f"stage_{n}") for n in range(1, 6)]
    return j.select("employee_id", "name", "office", *cells,
                    F.col("quiz_score").alias("quiz_points"), "activity_points", "initial_points",
                    "used_points", "available_points")


ROSTER_EXPORT_SQL = """
WITH l AS (SELECT user_id, quiz_index, arg_max(score, id) sc FROM quiz_scores
           WHERE deleted_at IS NULL AND quiz_index BETWEEN 1 AND 5 GROUP BY user_id, quiz_index),
s AS (SELECT user_id,
         sum(CASE WHEN type='quiz' THEN points ELSE 0 END) q,
         sum(CASE WHEN type='activity' THEN points ELSE 0 END) a,
         sum(CASE WHEN type='initial' THEN points ELSE 0 END) i,
         sum(CASE WHEN type='redeem' THEN points ELSE 0 END) r
      FROM points_ledger WHERE status='success' GROUP BY user_id)
SELECT st.employee_id, st.name, st.office,
  coalesce((SELECT CASE WHEN sc=100 THEN '通过' ELSE '未通过' END FROM l WHERE l.user_id=st.id AND quiz_index=1), '') stage_1,
  coalesce((SELECT CASE WHEN sc=100 THEN '通过' ELSE '未通过' END FROM l WHERE l.user_id=st.id AND quiz_index=2), '') stage_2,
  coalesce((SELECT CASE WHEN sc=100 THEN '通过' ELSE '未通过' END FROM l WHERE l.user_id=st.id AND quiz_index=3), '') stage_3,
  coalesce((SELECT CASE WHEN sc=100 THEN '通过' ELSE '未通过' END FROM l WHERE l.user_id=st.id AND quiz_index=4), '') stage_4,
  coalesce((SELECT CASE WHEN sc=100 THEN '通过' ELSE '未通过' END FROM l WHERE l.user_id=st.id AND quiz_index=5), '') stage_5,
  CAST(coalesce(q,0) AS BIGINT) quiz_points, CAST(coalesce(a,0) AS BIGINT) activity_points,
  CAST(coalesce(i,0) AS BIGINT) initial_points, CAST(coalesce(r,0) AS BIGINT) used_points,
  CAST(greatest(0, coalesce(q,0)+coalesce(a,0)+coalesce(i,0)-coalesce(r,0)) AS BIGINT) available_points
FROM staff st LEFT JOIN s ON s.user_id=st.id WHERE st.deleted_at IS NULL AND NOT st.is_admin
"""


def roster_export_csv(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or fresh_dir(spark, "roster-export")
    staff, scores, ledger = [read_table(spark, root, n) for n in ("staff", "quiz_scores", "points_ledger")]
    export = sinks.write_table(roster_export(staff, scores, ledger), out_dir, "rows")
    sinks.write_csv_with_bom(export.orderBy("employee_id"), os.path.join(out_dir, "csv"), ROSTER_EXPORT_HEADER)
    return export


def dashboard_report(spark: SparkSession, root: str, out_dir: str | None = None,
                     rollup_path: str | None = None) -> DataFrame:
    """The dashboard as a table and as JSON. The ledger is read once, or not at all if a roll-up is stored at ``rollup_path``."""
    out_dir = out_dir or fresh_dir(spark, "dashboard")
    staff, scores, ledger = [read_table(spark, root, n) for n in ("staff", "quiz_scores", "points_ledger")]
    if rollup_path is None:
        rollup_path = os.path.join(out_dir, "ledger_rollup")
        rollup.write_days(rollup.roll_up(ledger), rollup_path)
    snap = sinks.write_table(reports.dashboard(staff, scores, rollup.read_days(spark, rollup_path)), out_dir, "snapshot")
    sinks.write_report_json(snap, os.path.join(out_dir, "json"))
    return snap


def identity_match(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or fresh_dir(spark, "identity-match")
    claims, staff = read_table(spark, root, "identity_claims"), read_table(spark, root, "staff")
    matches = sinks.write_table(people.match_identities(claims, staff), out_dir, "matches")
    sinks.write_table(people.apply_offices(staff, matches), out_dir, "staff")
    return matches.select("seq", "user_id", "matched", "office_updated")


IDENTITY_MATCH_SQL = r"""
WITH c AS (SELECT seq,
    lower(regexp_replace(employee_id, '^[\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) k,
    lower(regexp_replace(name, '^[\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) n,
    regexp_replace(office, '^[\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') o
  FROM identity_claims),
p AS (SELECT lower(employee_id) k,
    lower(regexp_replace(name, '^[\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) n,
    min(id) id FROM staff WHERE deleted_at IS NULL GROUP BY 1, 2)
SELECT c.seq, CASE WHEN c.k <> '' AND c.n <> '' THEN p.id END user_id,
  (c.k <> '' AND c.n <> '' AND p.id IS NOT NULL) matched,
  (c.k <> '' AND c.n <> '' AND p.id IS NOT NULL AND coalesce(c.o <> '', false)) office_updated
FROM c LEFT JOIN p ON p.k = c.k AND p.n = c.n
"""


def settings_merge(spark: SparkSession, root: str, overwrite: bool = False,
                   out_dir: str | None = None) -> DataFrame:
    """Seed the default settings keys (insert only when absent) and the default operator account."""
    out_dir = out_dir or fresh_dir(spark, "settings-merge")
    settings, staff = read_table(spark, root, "app_settings"), read_table(spark, root, "staff")
    at = settings.agg(F.max("updated_at")).scalar()
    seeds = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(DEFAULT_SETTINGS)],
                                  "seq bigint, config_key string, value string")
    merged = sinks.write_table(people.merge_settings(settings, seeds, overwrite, at), out_dir, "app_settings")
    has_admin = staff.filter(F.col("employee_id") == DEFAULT_ADMIN["employee_id"]).limit(1).count() > 0
    if not has_admin:
        top = staff.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
        admin = staff.limit(0).unionByName(spark.createDataFrame(
            [(DEFAULT_ADMIN["employee_id"], DEFAULT_ADMIN["name"])], "employee_id string, name string").select(
            (top + 1).cast("bigint").alias("id"), at.cast("timestamp_ntz").alias("created_at"),
            at.cast("timestamp_ntz").alias("updated_at"), F.lit(None).cast("timestamp_ntz").alias("deleted_at"),
            "employee_id", "name", F.lit(True).alias("is_admin"),
            *[F.lit(0).cast("bigint").alias(c) for c in ("total_score", "points", "activity_points",
                                                         "used_points", "quiz_score", "initial_points")],
            F.lit("").alias("office")))
        staff = staff.unionByName(admin)
    sinks.write_table(staff, out_dir, "staff")
    return merged
