"""Campaign KPIs, rankings and the dashboard.

Every report is exact. Counts and sums are partial aggregates before the
shuffle; distinct counts dedupe on (group, value) first. Rankings take their
top ``k`` with a single ordered limit, then number the kept rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointsmith.operators import rollup
from pointsmith.operators.common import (
    ACTIVITY, FAILED, INITIAL, QUIZ, REDEEM, REFUNDED, SUCCESS, activity_cap, members,
    passing_rows, sum_if)
from pointsmith.operators.limits import bounded_broadcast

# Dashboard label for an empty office ("not given").
OFFICE_NOT_GIVEN = "未填写"
# Cached-points buckets of the dashboard, in display order: label, low, high (inclusive).
POINT_BUCKETS = [("0分", 0, 0), ("1-20分", 1, 20), ("21-50分", 21, 50), ("51-100分", 51, 100),
                 ("101-180分", 101, 180)]
# Label of the last bucket: everything else, including negative or missing points.
POINT_BUCKET_REST = "180分以上"
CARD_TYPES = [INITIAL, ACTIVITY, REDEEM]


def _count() -> Column:
    return F.count(F.lit(1)).cast("bigint")


def total_members(staff: DataFrame) -> DataFrame:
    return members(staff).agg(_count().alias("total_users"))


TOTAL_MEMBERS_SQL = """
SELECT CAST(count(*) AS BIGINT) total_users FROM staff WHERE deleted_at IS NULL AND NOT is_admin
"""


def live_members(staff: DataFrame) -> DataFrame:
    return members(staff).select(F.col("id").alias("user_id"), "employee_id", "name", "office")


LIVE_MEMBERS_SQL = """
SELECT id user_id, employee_id, name, office FROM staff WHERE deleted_at IS NULL AND NOT is_admin
"""


def participated_users(scores: DataFrame) -> DataFrame:
    """Distinct users with a live pass; admins and users without a live staff row count too."""
    return passing_rows(scores).agg(F.count_distinct("user_id").cast("bigint").alias("participated_users"))


PARTICIPATED_USERS_SQL = """
SELECT CAST(count(DISTINCT user_id) AS BIGINT) participated_users FROM quiz_scores
WHERE deleted_at IS NULL AND score=100
"""


def _distinct_stages(scores: DataFrame) -> DataFrame:
    return (passing_rows(scores).select("user_id", "quiz_index").distinct()
            .groupBy("user_id").agg(_count().alias("stages")))


def all_passed_users(scores: DataFrame) -> DataFrame:
    """Users with at least five distinct passed stages."""
    return (_distinct_stages(scores).filter(F.col("stages") >= 5)
            .agg(_count().alias("all_passed_users")))


ALL_PASSED_USERS_SQL = """
SELECT CAST(count(*) AS BIGINT) all_passed_users FROM (
  SELECT user_id FROM quiz_scores WHERE deleted_at IS NULL AND score=100
  GROUP BY user_id HAVING count(DISTINCT quiz_index) >= 5)
"""


def avg_passed_quizzes(scores: DataFrame) -> DataFrame:
    """Mean distinct passed stages per participating user, unrounded; 0 if none."""
    return (_distinct_stages(scores)
            .agg(F.coalesce(F.avg("stages"), F.lit(0.0)).cast("double").alias("avg_passed_quizzes")))


AVG_PASSED_QUIZZES_SQL = """
SELECT CAST(coalesce(avg(n), 0) AS DOUBLE) avg_passed_quizzes FROM (
  SELECT user_id, count(DISTINCT quiz_index) n FROM quiz_scores
  WHERE deleted_at IS NULL AND score=100 GROUP BY user_id)
"""


def participation_rate(staff: DataFrame, scores: DataFrame) -> DataFrame:
    """Participated users as a whole percentage of members, rounded half up in integer arithmetic."""
    p = participated_users(scores).withColumnRenamed("participated_users", "participated")
    m = total_members(staff).withColumnRenamed("total_users", "members")
    rate = F.when(F.col("members") == 0, F.lit(0)).otherwise(
        F.floor((F.col("participated") * 200 + F.col("members")) / (F.col("members") * 2)))
    return p.crossJoin(m).select("participated", "members", rate.cast("bigint").alias("rate"))


PARTICIPATION_RATE_SQL = """
WITH p AS (SELECT count(DISTINCT user_id) p FROM quiz_scores WHERE deleted_at IS NULL AND score=100),
m AS (SELECT count(*) m FROM staff WHERE deleted_at IS NULL AND NOT is_admin)
SELECT CAST(p AS BIGINT) participated, CAST(m AS BIGINT) members,
  CAST(CASE WHEN m=0 THEN 0 ELSE (200*p + m) // (2*m) END AS BIGINT) rate FROM p, m
"""


def ledger_totals(ledger: DataFrame) -> DataFrame:
    """Successful points per type and the successful redemption count, over the whole ledger."""
    return rollup.totals(rollup.roll_up(ledger, "type"))


LEDGER_TOTALS_SQL = """
SELECT CAST(coalesce(sum(points) FILTER (WHERE type='initial'),0) AS BIGINT) initial_points,
  CAST(coalesce(sum(points) FILTER (WHERE type='activity'),0) AS BIGINT) activity_points,
  CAST(coalesce(sum(points) FILTER (WHERE type='quiz'),0) AS BIGINT) quiz_points,
  CAST(coalesce(sum(points) FILTER (WHERE type='redeem'),0) AS BIGINT) redeem_points,
  CAST(count(*) FILTER (WHERE type='redeem') AS BIGINT) redeem_count
FROM points_ledger WHERE status='success'
"""


def zero_points_users(staff: DataFrame) -> DataFrame:
    """Members whose cached points are 0 and cached used points positive."""
    return (members(staff).filter((F.col("points") == 0) & (F.col("used_points") > 0))
            .agg(_count().alias("zero_points_users")))


ZERO_POINTS_USERS_SQL = """
SELECT CAST(count(*) AS BIGINT) zero_points_users FROM staff
WHERE deleted_at IS NULL AND NOT is_admin AND points=0 AND used_points>0
"""


def points_distribution(staff: DataFrame) -> DataFrame:
    """Members by cached points bucket; empty buckets absent; position is the bucket's display order."""
    p = F.col("points")
    label = F.lit(POINT_BUCKET_REST)
    pos = F.lit(len(POINT_BUCKETS) + 1)
    for i, (name, lo, hi) in reversed(list(enumerate(POINT_BUCKETS, start=1))):
        hit = p.between(lo, hi)
        label = F.when(hit, F.lit(name)).otherwise(label)
        pos = F.when(hit, F.lit(i)).otherwise(pos)
    return (members(staff).select(label.alias("label"), pos.cast("int").alias("position"))
            .groupBy("label", "position").agg(_count().alias("count"))
            .select("label", "count", "position"))


POINTS_DISTRIBUTION_SQL = """
SELECT label, CAST(count(*) AS BIGINT) count, CAST(position AS INTEGER) position FROM (
  SELECT CASE WHEN points=0 THEN '0分' WHEN points BETWEEN 1 AND 20 THEN '1-20分'
    WHEN points BETWEEN 21 AND 50 THEN '21-50分' WHEN points BETWEEN 51 AND 100 THEN '51-100分'
    WHEN points BETWEEN 101 AND 180 THEN '101-180分' ELSE '180分以上' END label,
    CASE WHEN points=0 THEN 1 WHEN points BETWEEN 1 AND 20 THEN 2 WHEN points BETWEEN 21 AND 50 THEN 3
    WHEN points BETWEEN 51 AND 100 THEN 4 WHEN points BETWEEN 101 AND 180 THEN 5 ELSE 6 END position
  FROM staff WHERE deleted_at IS NULL AND NOT is_admin)
GROUP BY label, position
"""


def type_stats(ledger: DataFrame) -> DataFrame:
    """Per ledger type other than quiz: people reached (successful rows), rows, points, failures, refunds."""
    return rollup.type_stats(rollup.roll_up(ledger, "type", "employee_id"))


TYPE_STATS_SQL = """
SELECT type, CAST(count(DISTINCT employee_id) FILTER (WHERE status='success') AS BIGINT) participants,
  CAST(count(*) AS BIGINT) op_count,
  CAST(coalesce(sum(points) FILTER (WHERE status='success'),0) AS BIGINT) total_points,
  CAST(count(*) FILTER (WHERE status='failed') AS BIGINT) fail_count,
  CAST(count(*) FILTER (WHERE status='refunded') AS BIGINT) refund_count,
  CAST(CASE type WHEN 'initial' THEN 1 WHEN 'activity' THEN 2 WHEN 'redeem' THEN 3 ELSE 0 END AS INTEGER) position
FROM points_ledger WHERE type <> 'quiz' GROUP BY type
"""


def type_reach_approx(ledger: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per type other than quiz: exact rows and a HyperLogLog++ estimate of successful people.

    Small groups are counted exactly: the estimate only stands in where the
    exact distinct count reaches 1000, so both are computed from one sketch
    pass and one partial distinct, and the cheaper exact figure wins below it.
    """
    s = F.col("status") == SUCCESS
    rows = ledger.filter(F.col("type") != QUIZ)
    approx = rows.groupBy("type").agg(
        _count().alias("op_count"),
        F.approx_count_distinct(F.when(s, F.col("employee_id")), rsd).cast("bigint").alias("est"))
    # Exact counts only for types whose estimate is near the small-group limit.
    small = (rows.filter(s).join(bounded_broadcast(approx.filter(F.col("est") < 1100).select("type")),
                                 "type", "left_semi")
             .select("type", "employee_id").distinct()
             .groupBy("type").agg(_count().alias("exact")))
    est = F.when(F.col("exact").isNotNull() & (F.col("exact") < 1000), F.col("exact")).otherwise(
        F.col("est"))
    return (approx.join(small, "type", "left")
            .select("type", "op_count", F.coalesce(est, F.lit(0)).cast("bigint").alias("participants")))


def today_stats(ledger: DataFrame, as_of: str | None = None) -> DataFrame:
    """Per type other than quiz on one date: people and rows of any status, successful points."""
    return rollup.day_stats(rollup.roll_up(ledger, "day", "type", "employee_id"), _as_of(ledger, as_of))


TODAY_STATS_SQL = """
WITH d AS (SELECT max(CAST(created_at AS DATE)) d FROM points_ledger)
SELECT type, CAST(count(DISTINCT employee_id) AS BIGINT) participants, CAST(count(*) AS BIGINT) op_count,
  CAST(coalesce(sum(points) FILTER (WHERE status='success'),0) AS BIGINT) total_points,
  CAST(CASE type WHEN 'initial' THEN 1 WHEN 'activity' THEN 2 WHEN 'redeem' THEN 3 ELSE 0 END AS INTEGER) position
FROM points_ledger, d WHERE type <> 'quiz' AND CAST(created_at AS DATE) = d.d GROUP BY type
"""


def _as_of(ledger: DataFrame, as_of: str | None) -> Column:
    """The report date: the given one, or the latest created_at date as a scalar subquery."""
    if as_of is not None:
        return F.lit(as_of).cast("date")
    return ledger.agg(F.max(F.to_date("created_at"))).scalar()


def daily_trend(ledger: DataFrame, as_of: str | None = None) -> DataFrame:
    """Successful activity and redeem counts per date from ``as_of - 6`` on, with no upper bound."""
    return rollup.trend(rollup.roll_up(ledger, "day", "type"), _as_of(ledger, as_of))


DAILY_TREND_SQL = """
WITH d AS (SELECT max(CAST(created_at AS DATE)) d FROM points_ledger)
SELECT CAST(created_at AS DATE) AS day,
  CAST(count(*) FILTER (WHERE status='success' AND type='activity') AS BIGINT) activity_ops,
  CAST(count(*) FILTER (WHERE status='success' AND type='redeem') AS BIGINT) redeem_ops
FROM points_ledger, d WHERE type IN ('activity','redeem') AND CAST(created_at AS DATE) >= d.d - 6
GROUP BY 1
"""


def type_cards(ledger: DataFrame, as_of: str | None = None) -> DataFrame:
    """Exactly three cards (initial, activity, redeem): lifetime and one-day figures, zero-filled.

    All figures come from one scan: an aggregate per (type, person), then
    per type, so both people counts are plain conditional counts. The report
    date is a scalar subquery.
    """
    spark = ledger.sparkSession
    cards = spark.createDataFrame([(t,) for t in CARD_TYPES], "type string")
    s = F.col("status")
    today = F.to_date("created_at") == _as_of(ledger, as_of)
    rows = ledger.filter(F.col("type").isin(CARD_TYPES))
    per = rows.groupBy("type", "employee_id").agg(
        F.count(F.lit(1)).alias("_n"), sum_if(s == SUCCESS).alias("_pts"),
        F.count_if(s == FAILED).alias("_failed"), F.count_if(s == REFUNDED).alias("_refunded"),
        F.max((s == SUCCESS).cast("int")).alias("_ok"), F.count_if(today).alias("_tn"),
        sum_if(today & (s == SUCCESS)).alias("_tpts"))
    figures = per.groupBy("type").agg(
        F.count_if(F.col("_ok") == 1).alias("participants"), F.sum("_n").alias("op_count"),
        F.sum("_pts").alias("total_points"), F.sum("_failed").alias("fail_count"),
        F.sum("_refunded").alias("refund_count"), F.count_if(F.col("_tn") > 0).alias("today_participants"),
        F.sum("_tn").alias("today_op_count"), F.sum("_tpts").alias("today_points"))
    names = ["participants", "op_count", "total_points", "fail_count", "refund_count",
             "today_participants", "today_op_count", "today_points"]
    out = F.broadcast(cards).join(figures, "type", "left")
    return out.select("type", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in names])


TYPE_CARDS_SQL = """
WITH d AS (SELECT max(CAST(created_at AS DATE)) d FROM points_ledger),
life AS (SELECT type, count(DISTINCT employee_id) FILTER (WHERE status='success') participants,
  count(*) op_count, coalesce(sum(points) FILTER (WHERE status='success'),0) total_points,
  count(*) FILTER (WHERE status='failed') fail_count, count(*) FILTER (WHERE status='refunded') refund_count
  FROM points_ledger GROUP BY type),
today AS (SELECT type, count(DISTINCT employee_id) tp, count(*) tc,
  coalesce(sum(points) FILTER (WHERE status='success'),0) tpts
  FROM points_ledger, d WHERE CAST(created_at AS DATE) = d.d GROUP BY type),
cards AS (SELECT * FROM (VALUES ('initial'), ('activity'), ('redeem')) v(type))
SELECT c.type, CAST(coalesce(participants,0) AS BIGINT) participants, CAST(coalesce(op_count,0) AS BIGINT) op_count,
  CAST(coalesce(total_points,0) AS BIGINT) total_points, CAST(coalesce(fail_count,0) AS BIGINT) fail_count,
  CAST(coalesce(refund_count,0) AS BIGINT) refund_count, CAST(coalesce(tp,0) AS BIGINT) today_participants,
  CAST(coalesce(tc,0) AS BIGINT) today_op_count, CAST(coalesce(tpts,0) AS BIGINT) today_points
FROM cards c LEFT JOIN life l ON l.type=c.type LEFT JOIN today t ON t.type=c.type
"""


def office_counts(staff: DataFrame) -> DataFrame:
    """Members per stored office value, compared exactly."""
    return members(staff).groupBy("office").agg(_count().alias("count"))


OFFICE_COUNTS_SQL = """
SELECT office, CAST(count(*) AS BIGINT) count FROM staff WHERE deleted_at IS NULL AND NOT is_admin GROUP BY office
"""


def office_stats(staff: DataFrame) -> DataFrame:
    """Members per office with empty shown as not given; position by count desc, then office."""
    office = F.when(F.col("office") == "", F.lit(OFFICE_NOT_GIVEN)).otherwise(F.col("office"))
    counts = members(staff).groupBy(office.alias("office")).agg(_count().alias("count"))
    # One row per distinct office: a small table, ranked in one partition.
    pos = F.row_number().over(Window.orderBy(F.desc("count"), "office")).cast("bigint")
    return counts.withColumn("position", pos)


OFFICE_STATS_SQL = """
SELECT office, count, CAST(row_number() OVER (ORDER BY count DESC, office) AS BIGINT) position FROM (
  SELECT CASE WHEN office='' THEN '未填写' ELSE office END office, CAST(count(*) AS BIGINT) count
  FROM staff WHERE deleted_at IS NULL AND NOT is_admin GROUP BY 1)
"""


def top_offices(staff: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` rows of :func:`office_stats`."""
    s = office_stats(staff).filter(F.col("position") <= k)
    return s.select(F.col("position").cast("int").alias("rank"), "office", "count")


TOP_OFFICES_SQL = """
SELECT CAST(position AS INTEGER) rank, office, count FROM (
  SELECT office, count, row_number() OVER (ORDER BY count DESC, office) position FROM (
    SELECT CASE WHEN office='' THEN '未填写' ELSE office END office, CAST(count(*) AS BIGINT) count
    FROM staff WHERE deleted_at IS NULL AND NOT is_admin GROUP BY 1)) WHERE position <= 10
"""


def activity_ranking(ledger: DataFrame, k: int = 20) -> DataFrame:
    """Successful activity rows by name: distinct people, scans and points; top ``k`` by people."""
    return rollup.activity_ranking(rollup.roll_up(ledger, "type", "product_name", "employee_id"), k)


ACTIVITY_RANKING_SQL = """
SELECT CAST(row_number() OVER (ORDER BY participants DESC, name) AS INTEGER) rank, * FROM (
  SELECT product_name name, CAST(count(DISTINCT employee_id) AS BIGINT) participants,
    CAST(count(*) AS BIGINT) scan_count, CAST(sum(points) AS BIGINT) total_points
  FROM points_ledger WHERE type='activity' AND status='success' GROUP BY product_name
  ORDER BY participants DESC, name LIMIT 20)
"""


def product_ranking(ledger: DataFrame, k: int = 20) -> DataFrame:
    """Successful redemptions by product name: count, points, distinct people; top ``k`` by count."""
    return rollup.product_ranking(rollup.roll_up(ledger, "type", "product_name", "employee_id"), k)


PRODUCT_RANKING_SQL = """
SELECT CAST(row_number() OVER (ORDER BY redeem_count DESC, name) AS INTEGER) rank, * FROM (
  SELECT product_name name, CAST(count(*) AS BIGINT) redeem_count, CAST(sum(points) AS BIGINT) total_points,
    CAST(count(DISTINCT employee_id) AS BIGINT) participants
  FROM points_ledger WHERE type='redeem' AND status='success' GROUP BY product_name
  ORDER BY redeem_count DESC, name LIMIT 20)
"""


def silent_users(staff: DataFrame, ledger: DataFrame) -> DataFrame:
    """Members with no successful activity or redeem row, matched on employee id ignoring case.

    The ledger side is reduced to its distinct lower-cased employee ids
    before the anti-join, so the booth account's many rows become one key.
    """
    return _without(staff, ledger.filter((F.col("status") == SUCCESS) & F.col("type").isin(ACTIVITY, REDEEM)))


def _without(staff: DataFrame, active: DataFrame) -> DataFrame:
    """Members whose employee id, in any case, is not in ``active``."""
    active = active.select(F.lower("employee_id").alias("k")).distinct()
    m = members(staff).select(F.col("id").alias("user_id"), "employee_id",
                              F.lower("employee_id").alias("k"))
    return m.join(active, "k", "left_anti").select("user_id", "employee_id")


SILENT_USERS_SQL = """
SELECT id user_id, employee_id FROM staff s WHERE deleted_at IS NULL AND NOT is_admin
AND NOT EXISTS (SELECT 1 FROM points_ledger l WHERE l.status='success' AND l.type IN ('activity','redeem')
                AND lower(l.employee_id) = lower(s.employee_id))
"""


def admin_stats(staff: DataFrame, scores: DataFrame, ledger: DataFrame,
                settings: DataFrame) -> DataFrame:
    """The operators' one-row summary; the average is rounded half up to one decimal."""
    st = _distinct_stages(scores).agg(F.count(F.lit(1)).alias("n"), F.sum("stages").alias("tot"))
    avg1 = F.when(F.col("n") > 0, F.floor((F.col("tot") * 20 + F.col("n")) / (F.col("n") * 2)) / 10
                  ).otherwise(F.lit(0.0)).cast("double")
    offices = office_counts(staff).agg(
        F.map_from_entries(F.collect_list(F.struct("office", "count"))).alias("office_counts"))
    tot = ledger_totals(ledger)
    return (total_members(staff)
            .crossJoin(participated_users(scores))
            .crossJoin(all_passed_users(scores))
            .crossJoin(st.select(avg1.alias("avg_passed_quizzes")))
            .crossJoin(tot)
            .crossJoin(offices)
            .crossJoin(activity_cap(settings))
            .select("total_users", "participated_users", "all_passed_users", "avg_passed_quizzes",
                    "activity_points", "redeem_points", "quiz_points", "redeem_count",
                    "office_counts", "activity_points_limit"))


ADMIN_STATS_SQL = """
WITH st AS (SELECT user_id, count(DISTINCT quiz_index) n FROM quiz_scores
            WHERE deleted_at IS NULL AND score=100 GROUP BY user_id),
a AS (SELECT count(*) n, sum(n) tot FROM st),
m AS (SELECT count(*) total_users FROM staff WHERE deleted_at IS NULL AND NOT is_admin),
o AS (SELECT map_from_entries(list(struct_pack(k := office, v := c))) office_counts FROM (
      SELECT office, CAST(count(*) AS BIGINT) c FROM staff WHERE deleted_at IS NULL AND NOT is_admin GROUP BY office)),
l AS (SELECT coalesce(sum(points) FILTER (WHERE type='activity'),0) activity_points,
        coalesce(sum(points) FILTER (WHERE type='redeem'),0) redeem_points,
        coalesce(sum(points) FILTER (WHERE type='quiz'),0) quiz_points,
        count(*) FILTER (WHERE type='redeem') redeem_count FROM points_ledger WHERE status='success'),
cap AS (SELECT coalesce(max(CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN TRY_CAST(value AS BIGINT) END), 0) c
        FROM app_settings WHERE config_key='activity_points_limit')
SELECT CAST(m.total_users AS BIGINT) total_users, CAST((SELECT count(*) FROM st) AS BIGINT) participated_users,
  CAST((SELECT count(*) FROM st WHERE n >= 5) AS BIGINT) all_passed_users,
  CAST(CASE WHEN a.n > 0 THEN floor((a.tot*20 + a.n) / (a.n*2)) / 10 ELSE 0 END AS DOUBLE) avg_passed_quizzes,
  CAST(activity_points AS BIGINT) activity_points, CAST(redeem_points AS BIGINT) redeem_points,
  CAST(quiz_points AS BIGINT) quiz_points, CAST(redeem_count AS BIGINT) redeem_count, o.office_counts,
  CAST(cap.c AS BIGINT) activity_points_limit
FROM m, a, o, l, cap
"""


def dashboard(staff: DataFrame, scores: DataFrame, by_day: DataFrame, as_of: str | None = None,
              k: int = 20) -> DataFrame:
    """One nested dashboard row: eleven headline figures and seven ranked lists.

    ``by_day`` is the ledger's roll-up, best a stored one: every ledger figure comes from it.
    """
    figures = rollup.ledger_figures(by_day, as_of, k)
    active = by_day.filter((F.col("success_count") > 0) & F.col("type").isin(ACTIVITY, REDEEM))
    out = (total_members(staff)
           .crossJoin(participated_users(scores))
           .crossJoin(all_passed_users(scores))
           .crossJoin(avg_passed_quizzes(scores))
           .crossJoin(figures)
           .crossJoin(zero_points_users(staff))
           .crossJoin(_without(staff, active).agg(_count().alias("silent_users")))
           .crossJoin(rollup.as_list(points_distribution(staff), "points_distribution", "position"))
           .crossJoin(rollup.as_list(office_stats(staff), "office_stats", "position")))
    lists = ["points_distribution", "type_stats", "today_stats", "daily_trend", "office_stats", "activity_ranking",
             "product_ranking"]
    return out.select(*(c for c in out.columns if c not in lists), *lists)


def points_liability_trend(ledger: DataFrame) -> DataFrame:
    """Per date: successful points issued (quiz, activity, initial) and redeemed, with running totals.

    ``outstanding`` is the running total issued minus the running total
    redeemed: the points the campaign still owes its people at the end of the
    day. The daily totals are one aggregate; the running sums run over the
    small per-day table.
    """
    t = F.col("type")
    daily = (ledger.filter(F.col("status") == SUCCESS)
             .groupBy(F.to_date("created_at").alias("day"))
             .agg(sum_if(t.isin(QUIZ, ACTIVITY, INITIAL)).alias("issued"), sum_if(t == REDEEM).alias("redeemed")))
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (daily.withColumn("issued_to_date", F.sum("issued").over(upto).cast("bigint"))
            .withColumn("redeemed_to_date", F.sum("redeemed").over(upto).cast("bigint"))
            .withColumn("outstanding", (F.col("issued_to_date") - F.col("redeemed_to_date")).cast("bigint")))


POINTS_LIABILITY_TREND_SQL = """
WITH d AS (SELECT CAST(created_at AS DATE) AS day,
    CAST(coalesce(sum(points) FILTER (WHERE type IN ('quiz','activity','initial')), 0) AS BIGINT) issued,
    CAST(coalesce(sum(points) FILTER (WHERE type = 'redeem'), 0) AS BIGINT) redeemed
  FROM points_ledger WHERE status = 'success' GROUP BY 1)
SELECT day, issued, redeemed,
  CAST(sum(issued) OVER (ORDER BY day) AS BIGINT) issued_to_date,
  CAST(sum(redeemed) OVER (ORDER BY day) AS BIGINT) redeemed_to_date,
  CAST(sum(issued) OVER (ORDER BY day) - sum(redeemed) OVER (ORDER BY day) AS BIGINT) outstanding
FROM d
"""
