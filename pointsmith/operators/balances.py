"""Ledger-derived balances, the cached counters on staff and their checks.

The ledger is the source of truth; the five counters on ``staff`` are a
cache of it. Each balance is one conditional aggregate over the ledger,
partially aggregated before the shuffle, then one join to staff.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointsmith.operators.common import (
    ACTIVITY, BONUS_POINTS, BONUS_ROWS, INITIAL, QUIZ, REDEEM, SUCCESS, balanced_bucket_seconds, floor_zero, ledger_sums,
    live_rows, members, passing_rows, sum_if, time_bucket)

_PARTS = ["quiz_score", "activity_points", "initial_points", "used_points"]


def _with_parts(staff: DataFrame, ledger: DataFrame) -> DataFrame:
    sums = ledger_sums(ledger)
    out = staff.join(sums, staff.id == sums.user_id, "left").drop(sums.user_id)
    return out.select(
        *[c for c in staff.columns if c not in _PARTS],
        *[F.coalesce(sums[c], F.lit(0)).cast("bigint").alias(c) for c in _PARTS])


def _available() -> F.Column:
    return floor_zero(F.col("quiz_score") + F.col("activity_points")
                      + F.col("initial_points") - F.col("used_points"))


def point_balances(staff: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per live staff row (admins included): successful ledger sums by type and the floored balance."""
    live = live_rows(staff).select("id")
    return (_with_parts(live, ledger)
            .select(F.col("id").alias("user_id"), *_PARTS, _available().alias("available_points")))


def less_refunds(balances: DataFrame, refunded: DataFrame) -> DataFrame:
    """Point balances after ledger rows (``user_id``, ``type``, ``points``) have been refunded."""
    types = dict(zip(_PARTS, (QUIZ, ACTIVITY, INITIAL, REDEEM), strict=True))
    back = refunded.groupBy("user_id").agg(*(sum_if(F.col("type") == t).alias(f"_{c}") for c, t in types.items()))
    left = [(F.col(c) - F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in _PARTS]
    return balances.join(back, "user_id", "left").select("user_id", *left).withColumn("available_points", _available())


POINT_BALANCES_SQL = """
WITH s AS (
  SELECT user_id,
         sum(CASE WHEN type='quiz' THEN points ELSE 0 END) q,
         sum(CASE WHEN type='activity' THEN points ELSE 0 END) a,
         sum(CASE WHEN type='initial' THEN points ELSE 0 END) i,
         sum(CASE WHEN type='redeem' THEN points ELSE 0 END) r
  FROM points_ledger WHERE status='success' GROUP BY user_id)
SELECT st.id AS user_id, CAST(coalesce(q,0) AS BIGINT) quiz_score,
       CAST(coalesce(a,0) AS BIGINT) activity_points, CAST(coalesce(i,0) AS BIGINT) initial_points,
       CAST(coalesce(r,0) AS BIGINT) used_points,
       CAST(greatest(0, coalesce(q,0)+coalesce(a,0)+coalesce(i,0)-coalesce(r,0)) AS BIGINT) available_points
FROM staff st LEFT JOIN s ON s.user_id = st.id WHERE st.deleted_at IS NULL
"""


def passing_row_counts(scores: DataFrame) -> DataFrame:
    """Passing live rows per user (repeats of one stage count separately)."""
    return passing_rows(scores).groupBy("user_id").agg(F.count(F.lit(1)).alias("passed_rows"))


def quiz_points(staff: DataFrame, scores: DataFrame) -> DataFrame:
    """Points each live person is entitled to from stage results: 20 for five or more passing rows."""
    counts = passing_row_counts(scores)
    live = live_rows(staff).select(F.col("id").alias("user_id"))
    return (live.join(counts, "user_id", "left")
            .select("user_id",
                    F.when(F.col("passed_rows") >= BONUS_ROWS, F.lit(BONUS_POINTS))
                    .otherwise(F.lit(0)).cast("int").alias("quiz_points")))


QUIZ_POINTS_SQL = """
WITH c AS (SELECT user_id, count(*) n FROM quiz_scores
           WHERE deleted_at IS NULL AND score=100 GROUP BY user_id)
SELECT s.id AS user_id, CAST(CASE WHEN coalesce(c.n,0) >= 5 THEN 20 ELSE 0 END AS INTEGER) quiz_points
FROM staff s LEFT JOIN c ON c.user_id=s.id WHERE s.deleted_at IS NULL
"""


def spendable_balances(staff: DataFrame, scores: DataFrame, ledger: DataFrame) -> DataFrame:
    """The balance a redemption is checked against: quiz points from stage results, the rest from the ledger."""
    q = quiz_points(staff, scores)
    b = point_balances(staff, ledger)
    return (q.join(b, "user_id")
            .select("user_id", F.col("quiz_points").cast("bigint").alias("quiz_points"),
                    "activity_points", "initial_points", "used_points",
                    floor_zero(F.col("quiz_points") + F.col("activity_points")
                               + F.col("initial_points") - F.col("used_points")).alias("spendable")))


SPENDABLE_BALANCES_SQL = """
WITH c AS (SELECT user_id, count(*) n FROM quiz_scores
           WHERE deleted_at IS NULL AND score=100 GROUP BY user_id),
s AS (SELECT user_id,
         sum(CASE WHEN type='activity' THEN points ELSE 0 END) a,
         sum(CASE WHEN type='initial' THEN points ELSE 0 END) i,
         sum(CASE WHEN type='redeem' THEN points ELSE 0 END) r
      FROM points_ledger WHERE status='success' GROUP BY user_id)
SELECT st.id user_id, CAST(CASE WHEN coalesce(c.n,0)>=5 THEN 20 ELSE 0 END AS BIGINT) quiz_points,
  CAST(coalesce(a,0) AS BIGINT) activity_points, CAST(coalesce(i,0) AS BIGINT) initial_points,
  CAST(coalesce(r,0) AS BIGINT) used_points,
  CAST(greatest(0, CASE WHEN coalesce(c.n,0)>=5 THEN 20 ELSE 0 END + coalesce(a,0)+coalesce(i,0)-coalesce(r,0)) AS BIGINT) spendable
FROM staff st LEFT JOIN c ON c.user_id=st.id LEFT JOIN s ON s.user_id=st.id
WHERE st.deleted_at IS NULL
"""


def refresh_balances(staff: DataFrame, ledger: DataFrame) -> DataFrame:
    """New staff snapshot: live rows get their five counters recomputed from the ledger.

    Soft-deleted rows keep their stored counters; every other column is kept.
    Applying it twice gives the same table.
    """
    sums = ledger_sums(ledger).withColumnRenamed("user_id", "_uid")
    j = staff.join(sums, staff.id == sums._uid, "left")
    live = F.col("deleted_at").isNull()
    new = {c: F.when(live, F.coalesce(sums[c], F.lit(0))).otherwise(staff[c]).cast("bigint")
           for c in _PARTS}
    pts = F.when(live, floor_zero(new["quiz_score"] + new["activity_points"]
                                  + new["initial_points"] - new["used_points"])
                 ).otherwise(staff["points"]).cast("bigint")
    cols = []
    for c in staff.columns:
        if c in new:
            cols.append(new[c].alias(c))
        elif c == "points":
            cols.append(pts.alias("points"))
        else:
            cols.append(staff[c])
    return j.select(*cols)


def refresh_users(staff: DataFrame, ledger: DataFrame, users: DataFrame) -> DataFrame:
    """Staff snapshot where only ``users`` (user_id) get their counters recomputed from ``ledger``."""
    refreshed = refresh_balances(staff.join(users, staff.id == users.user_id, "left_semi"), ledger)
    untouched = staff.join(users, staff.id == users.user_id, "left_anti")
    return refreshed.unionByName(untouched)


def balance_refresh_view(snapshot: DataFrame) -> DataFrame:
    return snapshot.select(F.col("id").alias("user_id"), "points", *_PARTS)


BALANCE_REFRESH_SQL = """
WITH s AS (
  SELECT user_id,
         sum(CASE WHEN type='quiz' THEN points ELSE 0 END) q,
         sum(CASE WHEN type='activity' THEN points ELSE 0 END) a,
         sum(CASE WHEN type='initial' THEN points ELSE 0 END) i,
         sum(CASE WHEN type='redeem' THEN points ELSE 0 END) r
  FROM points_ledger WHERE status='success' GROUP BY user_id)
SELECT st.id user_id,
  CAST(CASE WHEN deleted_at IS NULL THEN greatest(0, coalesce(q,0)+coalesce(a,0)+coalesce(i,0)-coalesce(r,0)) ELSE st.points END AS BIGINT) points,
  CAST(CASE WHEN deleted_at IS NULL THEN coalesce(q,0) ELSE st.quiz_score END AS BIGINT) quiz_score,
  CAST(CASE WHEN deleted_at IS NULL THEN coalesce(a,0) ELSE st.activity_points END AS BIGINT) activity_points,
  CAST(CASE WHEN deleted_at IS NULL THEN coalesce(i,0) ELSE st.initial_points END AS BIGINT) initial_points,
  CAST(CASE WHEN deleted_at IS NULL THEN coalesce(r,0) ELSE st.used_points END AS BIGINT) used_points
FROM staff st LEFT JOIN s ON s.user_id = st.id
"""


def reconcile_balances(staff: DataFrame, ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Members whose stored counters differ from the ledger, and the repaired staff table.

    Returns ``(differences, repaired)``. ``differences`` has old and new values
    of all five counters for each member that needs fixing; running it on
    ``repaired`` yields no rows.
    """
    repaired = refresh_balances(staff, ledger)
    old = members(staff).select(F.col("id").alias("user_id"),
                                *[F.col(c).alias("old_" + c) for c in ["points"] + _PARTS])
    new = repaired.select(F.col("id").alias("user_id"),
                          *[F.col(c).alias("new_" + c) for c in ["points"] + _PARTS])
    j = old.join(new, "user_id")
    differs = None
    for c in ["points"] + _PARTS:
        d = ~F.col("old_" + c).eqNullSafe(F.col("new_" + c))
        differs = d if differs is None else differs | d
    cols = ["user_id"] + [p + c for c in ["points"] + _PARTS for p in ("old_", "new_")]
    return j.filter(differs).select(*cols), repaired


BALANCE_RECONCILE_SQL = """
WITH s AS (
  SELECT user_id,
         sum(CASE WHEN type='quiz' THEN points ELSE 0 END) q,
         sum(CASE WHEN type='activity' THEN points ELSE 0 END) a,
         sum(CASE WHEN type='initial' THEN points ELSE 0 END) i,
         sum(CASE WHEN type='redeem' THEN points ELSE 0 END) r
  FROM points_ledger WHERE status='success' GROUP BY user_id),
n AS (
  SELECT st.id user_id, st.points old_points, st.quiz_score old_quiz_score, st.activity_points old_activity_points,
    st.initial_points old_initial_points, st.used_points old_used_points,
    CAST(greatest(0, coalesce(q,0)+coalesce(a,0)+coalesce(i,0)-coalesce(r,0)) AS BIGINT) new_points,
    CAST(coalesce(q,0) AS BIGINT) new_quiz_score, CAST(coalesce(a,0) AS BIGINT) new_activity_points,
    CAST(coalesce(i,0) AS BIGINT) new_initial_points, CAST(coalesce(r,0) AS BIGINT) new_used_points
  FROM staff st LEFT JOIN s ON s.user_id = st.id
  WHERE st.deleted_at IS NULL AND NOT st.is_admin)
SELECT user_id, old_points, new_points, old_quiz_score, new_quiz_score, old_activity_points, new_activity_points,
  old_initial_points, new_initial_points, old_used_points, new_used_points
FROM n
WHERE old_points IS DISTINCT FROM new_points OR old_quiz_score IS DISTINCT FROM new_quiz_score
  OR old_activity_points IS DISTINCT FROM new_activity_points OR old_initial_points IS DISTINCT FROM new_initial_points
  OR old_used_points IS DISTINCT FROM new_used_points
"""


def audit_balances(staff: DataFrame) -> DataFrame:
    """Every member whose cached ``points`` differs from the formula over its cached parts."""
    expected = floor_zero(F.col("quiz_score") + F.col("activity_points")
                          + F.col("initial_points") - F.col("used_points"))
    return (members(staff)
            .select(F.col("id").alias("user_id"), "points", expected.alias("expected"))
            .filter(~F.col("points").eqNullSafe(F.col("expected"))))


def audit_counts(staff: DataFrame) -> DataFrame:
    """Pass and fail counts of :func:`audit_balances` over the whole table."""
    expected = floor_zero(F.col("quiz_score") + F.col("activity_points")
                          + F.col("initial_points") - F.col("used_points"))
    ok = F.col("points").eqNullSafe(expected)
    return members(staff).agg(F.count_if(ok).alias("passed"), F.count_if(~ok).alias("failed"))


BALANCE_AUDIT_SQL = """
SELECT id user_id, points, CAST(greatest(0, quiz_score+activity_points+initial_points-used_points) AS BIGINT) expected
FROM staff WHERE deleted_at IS NULL AND NOT is_admin
  AND points IS DISTINCT FROM CAST(greatest(0, quiz_score+activity_points+initial_points-used_points) AS BIGINT)
"""


def overspent_redemptions(ledger: DataFrame) -> DataFrame:
    """Successful redemptions that cost more than the person had at that moment, with the balance before them.

    The balance is the sum over the person's earlier successful rows by time and id, never floored. It is
    summed within ranges of time first and then over the ranges, so that nobody's rows are sorted in one task.
    """
    gain = (F.when(F.col("type").isin(QUIZ, ACTIVITY, INITIAL), F.col("points")).when(F.col("type") == REDEEM, -F.col("points"))
            .otherwise(F.lit(0)))
    rows = ledger.filter(F.col("status") == SUCCESS).select("id", "user_id", "created_at", "type", "points", gain.alias("_gain"))
    width = balanced_bucket_seconds(rows, "created_at", ["user_id"])
    rows = rows.withColumn("_range", time_bucket(F.col("created_at"), width))
    earlier = (Window.unboundedPreceding, -1)
    within = Window.partitionBy("user_id", "_range").orderBy("created_at", "id").rowsBetween(*earlier)
    before = Window.partitionBy("user_id").orderBy("_range").rowsBetween(*earlier)
    starts = rows.groupBy("user_id", "_range").agg(F.sum("_gain").alias("_sum")).select(
        "user_id", "_range", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    balance = (F.col("_start") + F.col("_own")).cast("bigint")
    return (rows.withColumn("_own", F.coalesce(F.sum("_gain").over(within), F.lit(0))).filter(F.col("type") == REDEEM)
            .join(starts, ["user_id", "_range"]).filter(F.col("points") > balance)
            .select(F.col("id").alias("ledger_id"), "user_id", "points", balance.alias("balance_before")))


OVERSPENT_REDEMPTIONS_SQL = """
SELECT id AS ledger_id, user_id, points, CAST(b AS BIGINT) AS balance_before FROM (
  SELECT *, coalesce(sum(CASE WHEN type IN ('quiz', 'activity', 'initial') THEN points WHEN type = 'redeem' THEN -points ELSE 0 END)
    OVER (PARTITION BY user_id ORDER BY created_at, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS b
  FROM points_ledger WHERE status = 'success') WHERE type = 'redeem' AND points > b
"""
