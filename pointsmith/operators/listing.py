"""Operator-facing listings: searches, histories, pages, catalogs and settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointsmith.functions.text import like_contains
from pointsmith.operators.balances import passing_row_counts
from pointsmith.operators.common import (
    FAILED, STAGES, activity_cap, balanced_bucket_seconds, live_rows, members, page_by_rank, positions, time_bucket)
from pointsmith.operators.progress import matrix_columns, stage_flags

# Stage opening times are written like "2026-03-02 9:00" (one- or two-digit hour).
OPEN_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}$"
OPEN_TIME_FORMAT = "yyyy-MM-dd H:mm"


def user_search(staff: DataFrame, term: str) -> DataFrame:
    """Members whose employee id or name contains ``term`` ignoring case; ``%``/``_`` are wildcards."""
    return matching_members(staff, term).select("user_id", "employee_id", "name")


def matching_members(staff: DataFrame, term: str) -> DataFrame:
    pat = like_contains(term)
    hit = F.col("employee_id").ilike(pat) | F.col("name").ilike(pat)
    return members(staff).filter(hit).select(F.col("id").alias("user_id"), "employee_id", "name", "office")


def member_score_page(staff: DataFrame, scores: DataFrame, term: str = "", page: int = 1, size: int = 20) -> DataFrame:
    """One page of the members that match ``term``, by id, with their stage results and the number of matches.

    Stage results are read for the members on the page only.
    """
    page, size = clamp_page(page, size)
    top = page_by_rank(matching_members(staff, term), F.col("user_id"), [F.col("user_id")], page, size)
    top = top.withColumnRenamed("total", "_total")
    shown = scores.join(F.broadcast(top.select("user_id")), "user_id", "left_semi")
    wide = matrix_columns(top.join(stage_flags(shown), "user_id", "left").join(passing_row_counts(shown), "user_id", "left"),
                          ["position", "passed_rows", "_total"])
    return wide.select("position", "user_id", "employee_id", "name", "office",
                       F.coalesce("passed_rows", F.lit(0)).cast("bigint").alias("passing_rows"),
                       *[f"quiz_{n}" for n in STAGES], "passed_count", "quiz_score", F.col("_total").alias("total"))


def member_score_page_sql(term: str = "", page: int = 1, size: int = 20) -> str:
    page, size = clamp_page(page, size)
    flags = ", ".join(f"coalesce(bool_or(l.quiz_index = {n} AND l.sc = 100), false) AS quiz_{n}" for n in STAGES)
    passed = " + ".join(f"quiz_{n}::INT" for n in STAGES)
    return f"""
WITH m AS (SELECT u.*, s.office, row_number() OVER (ORDER BY user_id) AS position, count(*) OVER () AS total
           FROM ({user_search_sql(term)}) u JOIN staff s ON s.id = u.user_id),
l AS (SELECT user_id, quiz_index, arg_max(score, id) AS sc FROM quiz_scores WHERE deleted_at IS NULL GROUP BY 1, 2),
f AS (SELECT m.position, m.user_id, m.employee_id, m.name, m.office, m.total, {flags},
        (SELECT count(*) FROM quiz_scores q WHERE q.user_id = m.user_id AND q.deleted_at IS NULL AND q.score = 100) AS passing_rows
      FROM m LEFT JOIN l ON l.user_id = m.user_id WHERE m.position BETWEEN {(page - 1) * size + 1} AND {page * size}
      GROUP BY ALL)
SELECT position, user_id, employee_id, name, office, passing_rows, {", ".join(f"quiz_{n}" for n in STAGES)},
  CAST({passed} AS INTEGER) AS passed_count, CAST(CASE WHEN {passed} = 5 THEN 20 ELSE 0 END AS INTEGER) AS quiz_score, total FROM f
"""


def user_search_sql(term: str) -> str:
    t = term.replace("'", "''")
    return f"""
SELECT id user_id, employee_id, name FROM staff WHERE deleted_at IS NULL AND NOT is_admin
AND (lower(employee_id) LIKE lower('%{t}%') OR lower(name) LIKE lower('%{t}%'))
"""


def _newest_first(df: DataFrame, partition: list[str] | tuple = ()) -> DataFrame:
    order = [F.desc("created_at"), F.desc("id")]
    width = balanced_bucket_seconds(df, "created_at", partition)
    return positions(df, order, time_bucket(F.col("created_at"), width, True), partition)


def ledger_search(ledger: DataFrame, term: str = "", status: str = "", type_: str = "") -> DataFrame:
    """Ledger rows matching optional text, status and type filters, numbered newest first."""
    rows = ledger
    if term:
        pat = like_contains(term)
        rows = rows.filter(F.col("employee_id").ilike(pat) | F.col("user_name").ilike(pat)
                           | F.col("product_name").ilike(pat))
    if status:
        rows = rows.filter(F.col("status") == status)
    if type_:
        rows = rows.filter(F.col("type") == type_)
    rows = rows.select("id", "created_at", "employee_id", "user_name", "product_name", "points",
                       "status", "type")
    return _newest_first(rows)


def ledger_search_sql(term: str = "", status: str = "", type_: str = "") -> str:
    conds = ["TRUE"]
    if term:
        t = term.replace("'", "''")
        conds.append(f"(lower(employee_id) LIKE lower('%{t}%') OR lower(user_name) LIKE lower('%{t}%') "
                     f"OR lower(product_name) LIKE lower('%{t}%'))")
    if status:
        conds.append(f"status = '{status}'")
    if type_:
        conds.append(f"type = '{type_}'")
    return f"""
SELECT id, created_at, employee_id, user_name, product_name, points, status, type,
  CAST(row_number() OVER (ORDER BY created_at DESC, id DESC) AS BIGINT) position
FROM points_ledger WHERE {' AND '.join(conds)}
"""


def user_history(ledger: DataFrame) -> DataFrame:
    """Every non-failed ledger row, numbered newest first within its user."""
    rows = (ledger.filter(F.col("status") != FAILED)
            .select("user_id", "id", "created_at", "type", "status", "product_name", "points"))
    return _newest_first(rows, ["user_id"])


USER_HISTORY_SQL = """
SELECT user_id, id, created_at, type, status, product_name, points,
  CAST(row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, id DESC) AS BIGINT) position
FROM points_ledger WHERE status <> 'failed'
"""


def clamp_page(page: int, size: int) -> tuple[int, int]:
    """A page below 1 becomes 1; a size outside 1..100 becomes 20."""
    page = page if page >= 1 else 1
    size = size if 1 <= size <= 100 else 20
    return page, size


def ledger_page(ledger: DataFrame, page: int = 1, size: int = 20) -> DataFrame:
    """One page of the ledger, newest first, with the total row count on every row."""
    page, size = clamp_page(page, size)
    cols = ["id", "created_at", "employee_id", "product_name", "points", "status", "type"]
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    age = -F.timestamp_diff("MICROSECOND", epoch, F.col("created_at"))
    top = page_by_rank(ledger.select(*cols), age, [F.desc("created_at"), F.desc("id")], page, size)
    return top.select("position", *cols, "total")


def ledger_page_sql(page: int = 1, size: int = 20) -> str:
    page, size = clamp_page(page, size)
    lo, hi = (page - 1) * size + 1, page * size
    return f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY created_at DESC, id DESC) AS BIGINT) position, id, created_at,
    employee_id, product_name, points, status, type, CAST(count(*) OVER () AS BIGINT) total
  FROM points_ledger) WHERE position BETWEEN {lo} AND {hi}
"""


def catalog_listing(products: DataFrame, activities: DataFrame, active_only: bool = False) -> DataFrame:
    """Live products and activities in display order (sort_order, then id); sold-out products stay."""
    def side(df: DataFrame, kind: str, stock: Column) -> DataFrame:
        df = live_rows(df)
        if active_only:
            df = df.filter(F.col("is_active"))
        return df.select(F.lit(kind).alias("kind"), "id", "name", "points", stock.alias("stock"),
                         "is_active", "sort_order")
    both = side(products, "product", F.col("stock")).unionByName(
        side(activities, "activity", F.lit(None).cast("bigint")))
    # The catalogs are fixed, small tables; one window partition per kind.
    pos = F.row_number().over(Window.partitionBy("kind").orderBy("sort_order", "id")).cast("bigint")
    return both.select("kind", "id", "name", "points", "stock", "is_active", pos.alias("position"))


def catalog_listing_sql(active_only: bool = False) -> str:
    f = " AND is_active" if active_only else ""
    return f"""
SELECT kind, id, name, points, stock, is_active,
  CAST(row_number() OVER (PARTITION BY kind ORDER BY sort_order, id) AS BIGINT) position FROM (
  SELECT 'product' kind, id, name, points, stock, is_active, sort_order FROM reward_products
  WHERE deleted_at IS NULL{f}
  UNION ALL
  SELECT 'activity', id, name, points, CAST(NULL AS BIGINT), is_active, sort_order FROM campaign_activities
  WHERE deleted_at IS NULL{f})
"""


def settings_view(settings: DataFrame) -> DataFrame:
    """All settings as one map, with the effective activity cap."""
    m = settings.agg(F.map_from_entries(F.collect_list(F.struct("config_key", "value"))).alias("settings"))
    return m.crossJoin(activity_cap(settings))


SETTINGS_VIEW_SQL = """
SELECT (SELECT map_from_entries(list(struct_pack(k := config_key, v := value))) FROM app_settings) settings,
  CAST(coalesce((SELECT max(CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN TRY_CAST(value AS BIGINT) END)
    FROM app_settings WHERE config_key='activity_points_limit'), 0) AS BIGINT) activity_points_limit
"""


def stage_open_times(settings: DataFrame) -> DataFrame:
    """Parsed ``quiz_N_open_time`` per stage; empty or malformed values give no time."""
    stage = F.regexp_extract("config_key", r"^quiz_([1-5])_open_time$", 1)
    v = F.col("value")
    parsed = F.when(v.rlike(OPEN_TIME_PATTERN), F.try_to_timestamp(v, F.lit(OPEN_TIME_FORMAT)))
    return (settings.filter(stage != "")
            .select(stage.cast("int").alias("quiz_index"),
                    parsed.cast("timestamp_ntz").alias("open_at")))


def stage_open_status(marks: DataFrame, settings: DataFrame) -> DataFrame:
    """Per stage mark: whether its stage was open (strictly after its opening time) when marked."""
    opens = stage_open_times(settings)
    j = marks.join(F.broadcast(opens), "quiz_index", "left")
    is_open = F.coalesce(F.col("marked_at") > F.col("open_at"), F.lit(False))
    return j.select("seq", "quiz_index", is_open.alias("open"))


STAGE_OPEN_STATUS_SQL = """
WITH o AS (
  SELECT CAST(regexp_extract(config_key, '^quiz_([1-5])_open_time$', 1) AS INTEGER) quiz_index,
    CASE WHEN regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}')
      THEN try_strptime(value, '%Y-%m-%d %H:%M') END open_at
  FROM app_settings WHERE regexp_matches(config_key, '^quiz_[1-5]_open_time$'))
SELECT m.seq, m.quiz_index, coalesce(m.marked_at > o.open_at, false) open
FROM stage_marks m LEFT JOIN o ON o.quiz_index = m.quiz_index
"""
