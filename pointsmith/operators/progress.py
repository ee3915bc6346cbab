"""Quiz-stage progress: pass counts, the per-stage matrix, profiles and the leaderboard.

Two counting rules coexist on purpose: bonus eligibility and the leaderboard
count passing *rows* (a repeated stage counts again), while the completion
counts count distinct stages. Per-stage flags come from the latest live row
of the stage (highest id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointsmith.operators.balances import passing_row_counts, point_balances
from pointsmith.operators.common import (
    BONUS_POINTS, PASS_SCORE, STAGES, activity_cap, live_rows, members, passing_rows)


def passed_count_per_user(staff: DataFrame, scores: DataFrame) -> DataFrame:
    """Every member with its number of passing live rows, 0 if none."""
    counts = passing_row_counts(scores)
    return (members(staff).select(F.col("id").alias("user_id"))
            .join(counts, "user_id", "left")
            .select("user_id", F.coalesce("passed_rows", F.lit(0)).cast("bigint").alias("passed_count")))


PASSED_COUNT_PER_USER_SQL = """
SELECT s.id user_id, CAST(count(q.id) AS BIGINT) passed_count
FROM staff s LEFT JOIN quiz_scores q ON q.user_id=s.id AND q.deleted_at IS NULL AND q.score=100
WHERE s.deleted_at IS NULL AND NOT s.is_admin GROUP BY s.id
"""


def stage_flags(scores: DataFrame) -> DataFrame:
    """Per user, ``quiz_1..quiz_5`` from the latest live row of each stage, in one aggregation.

    ``max_by(score, id if stage = N)`` picks the highest-id row of stage N;
    it combines map-side, so no per-user list is built.
    """
    live = live_rows(scores).filter(F.col("quiz_index").isin(STAGES))
    aggs = [F.max_by(F.col("score"), F.when(F.col("quiz_index") == n, F.col("id"))).alias(f"s{n}")
            for n in STAGES]
    return live.groupBy("user_id").agg(*aggs)


def _flag_columns() -> list:
    return [F.coalesce(F.col(f"s{n}") == PASS_SCORE, F.lit(False)).alias(f"quiz_{n}") for n in STAGES]


def score_matrix(staff: DataFrame, scores: DataFrame) -> DataFrame:
    """Per member: pass flag per stage, number of flags set, and quiz points (20 if all five)."""
    m = members(staff).select(F.col("id").alias("user_id"), "employee_id", "name", "office")
    return matrix_columns(m.join(stage_flags(scores), "user_id", "left"))


def matrix_columns(df: DataFrame, extra: list[str] = ()) -> DataFrame:
    """Score-matrix columns of people joined with their :func:`stage_flags`, keeping the ``extra`` ones."""
    df = df.select("user_id", "employee_id", "name", "office", *extra, *_flag_columns())
    count = sum(F.col(f"quiz_{n}").cast("int") for n in STAGES)
    return (df.withColumn("passed_count", count.cast("int"))
            .withColumn("quiz_score", F.when(F.col("passed_count") == len(STAGES), F.lit(BONUS_POINTS))
                        .otherwise(F.lit(0)).cast("int")))


SCORE_MATRIX_SQL = """
WITH l AS (
  SELECT user_id, quiz_index, arg_max(score, id) sc FROM quiz_scores
  WHERE deleted_at IS NULL AND quiz_index BETWEEN 1 AND 5 GROUP BY user_id, quiz_index),
p AS (
  SELECT user_id,
    bool_or(quiz_index=1 AND sc=100) q1, bool_or(quiz_index=2 AND sc=100) q2, bool_or(quiz_index=3 AND sc=100) q3,
    bool_or(quiz_index=4 AND sc=100) q4, bool_or(quiz_index=5 AND sc=100) q5
  FROM l GROUP BY user_id),
m AS (
  SELECT s.id user_id, s.employee_id, s.name, s.office,
    coalesce(q1,false) quiz_1, coalesce(q2,false) quiz_2, coalesce(q3,false) quiz_3,
    coalesce(q4,false) quiz_4, coalesce(q5,false) quiz_5
  FROM staff s LEFT JOIN p ON p.user_id=s.id WHERE s.deleted_at IS NULL AND NOT s.is_admin)
SELECT *, CAST(quiz_1::INT+quiz_2::INT+quiz_3::INT+quiz_4::INT+quiz_5::INT AS INTEGER) passed_count,
  CAST(CASE WHEN quiz_1 AND quiz_2 AND quiz_3 AND quiz_4 AND quiz_5 THEN 20 ELSE 0 END AS INTEGER) quiz_score
FROM m
"""


def leaderboard(staff: DataFrame, scores: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` members by passing rows (repeats counted), then id; shown with score-matrix columns.

    The top-k is taken on the narrow (user, count) table first; only those
    ``k`` users are widened with their stage flags.
    """
    counts = passing_row_counts(scores)
    base = (members(staff).select(F.col("id").alias("user_id"), "employee_id", "name", "office")
            .join(counts, "user_id", "left")
            .withColumn("passed_rows", F.coalesce("passed_rows", F.lit(0))))
    top = base.orderBy(F.desc("passed_rows"), "user_id").limit(k)
    flags = stage_flags(scores.join(F.broadcast(top.select("user_id")), "user_id", "left_semi"))
    wide = matrix_columns(top.join(flags, "user_id", "left"), extra=["passed_rows"])
    rank = F.row_number().over(Window.orderBy(F.desc("passed_rows"), "user_id")).cast("int")
    return wide.select(rank.alias("rank"), "user_id", "employee_id", "name", "office",
                       *[f"quiz_{n}" for n in STAGES], "passed_count", "quiz_score")


LEADERBOARD_SQL = """
WITH c AS (SELECT user_id, count(*) n FROM quiz_scores WHERE deleted_at IS NULL AND score=100 GROUP BY user_id),
t AS (SELECT s.id user_id, coalesce(c.n,0) n FROM staff s LEFT JOIN c ON c.user_id=s.id
      WHERE s.deleted_at IS NULL AND NOT s.is_admin ORDER BY n DESC, user_id LIMIT 20),
l AS (SELECT user_id, quiz_index, arg_max(score, id) sc FROM quiz_scores
      WHERE deleted_at IS NULL AND quiz_index BETWEEN 1 AND 5 GROUP BY user_id, quiz_index),
p AS (SELECT user_id,
    bool_or(quiz_index=1 AND sc=100) q1, bool_or(quiz_index=2 AND sc=100) q2, bool_or(quiz_index=3 AND sc=100) q3,
    bool_or(quiz_index=4 AND sc=100) q4, bool_or(quiz_index=5 AND sc=100) q5 FROM l GROUP BY user_id),
m AS (SELECT t.n, s.id user_id, s.employee_id, s.name, s.office,
    coalesce(q1,false) quiz_1, coalesce(q2,false) quiz_2, coalesce(q3,false) quiz_3,
    coalesce(q4,false) quiz_4, coalesce(q5,false) quiz_5
  FROM t JOIN staff s ON s.id=t.user_id LEFT JOIN p ON p.user_id=t.user_id)
SELECT CAST(row_number() OVER (ORDER BY n DESC, user_id) AS INTEGER) rank, user_id, employee_id, name, office,
  quiz_1, quiz_2, quiz_3, quiz_4, quiz_5,
  CAST(quiz_1::INT+quiz_2::INT+quiz_3::INT+quiz_4::INT+quiz_5::INT AS INTEGER) passed_count,
  CAST(CASE WHEN quiz_1 AND quiz_2 AND quiz_3 AND quiz_4 AND quiz_5 THEN 20 ELSE 0 END AS INTEGER) quiz_score
FROM m
"""


def user_profiles(staff: DataFrame, scores: DataFrame) -> DataFrame:
    """Each live person (admins included): identity, latest score per stage as a map, cached quiz points."""
    latest = (live_rows(scores).groupBy("user_id", "quiz_index")
              .agg(F.max_by("score", "id").alias("score")))
    maps = (latest.groupBy("user_id")
            .agg(F.map_from_entries(F.collect_list(F.struct("quiz_index", "score"))).alias("scores")))
    live = live_rows(staff).select(F.col("id").alias("user_id"), "employee_id", "name", "office",
                                   F.col("quiz_score").alias("total_score"))
    empty = F.create_map().cast("map<int,int>")
    return (live.join(maps, "user_id", "left")
            .select("user_id", "employee_id", "name", "office",
                    F.coalesce("scores", empty).alias("scores"), "total_score"))


USER_PROFILES_SQL = """
WITH l AS (SELECT user_id, quiz_index, arg_max(score, id) sc FROM quiz_scores
           WHERE deleted_at IS NULL GROUP BY user_id, quiz_index),
m AS (SELECT user_id, map_from_entries(list(struct_pack(k := quiz_index, v := sc))) scores FROM l GROUP BY user_id)
SELECT s.id user_id, s.employee_id, s.name, s.office, coalesce(m.scores, MAP {}::MAP(INTEGER, INTEGER)) scores,
  s.quiz_score total_score
FROM staff s LEFT JOIN m ON m.user_id=s.id WHERE s.deleted_at IS NULL
"""


def points_detail(staff: DataFrame, scores: DataFrame, ledger: DataFrame,
                  settings: DataFrame) -> DataFrame:
    """Each live person's points page: balance parts, passed stages, progress and the activity cap."""
    bal = point_balances(staff, ledger)
    passed = (passing_rows(scores).groupBy("user_id")
              .agg(F.sort_array(F.collect_list("quiz_index")).alias("passed_quizzes")))
    cap = activity_cap(settings)
    empty = F.array().cast("array<int>")
    return (bal.join(passed, "user_id", "left")
            .crossJoin(F.broadcast(cap))
            .select("user_id", "quiz_score", "activity_points", "initial_points", "used_points",
                    "available_points",
                    F.coalesce("passed_quizzes", empty).alias("passed_quizzes"),
                    (F.lit(20) * F.size(F.coalesce("passed_quizzes", empty))).cast("int").alias("progress"),
                    "activity_points_limit",
                    F.col("quiz_score").alias("total_score")))


POINTS_DETAIL_SQL = """
WITH s AS (
  SELECT user_id,
         sum(CASE WHEN type='quiz' THEN points ELSE 0 END) q,
         sum(CASE WHEN type='activity' THEN points ELSE 0 END) a,
         sum(CASE WHEN type='initial' THEN points ELSE 0 END) i,
         sum(CASE WHEN type='redeem' THEN points ELSE 0 END) r
  FROM points_ledger WHERE status='success' GROUP BY user_id),
p AS (SELECT user_id, list_sort(list(quiz_index)) pq FROM quiz_scores
      WHERE deleted_at IS NULL AND score=100 GROUP BY user_id),
cap AS (SELECT coalesce(max(CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN TRY_CAST(value AS BIGINT) END), 0) c
        FROM app_settings WHERE config_key='activity_points_limit')
SELECT st.id user_id, CAST(coalesce(q,0) AS BIGINT) quiz_score, CAST(coalesce(a,0) AS BIGINT) activity_points,
  CAST(coalesce(i,0) AS BIGINT) initial_points, CAST(coalesce(r,0) AS BIGINT) used_points,
  CAST(greatest(0, coalesce(q,0)+coalesce(a,0)+coalesce(i,0)-coalesce(r,0)) AS BIGINT) available_points,
  coalesce(p.pq, []::INTEGER[]) passed_quizzes, CAST(20*len(coalesce(p.pq, []::INTEGER[])) AS INTEGER) progress,
  CAST(cap.c AS BIGINT) activity_points_limit, CAST(coalesce(q,0) AS BIGINT) total_score
FROM staff st LEFT JOIN s ON s.user_id=st.id LEFT JOIN p ON p.user_id=st.id CROSS JOIN cap
WHERE st.deleted_at IS NULL
"""
