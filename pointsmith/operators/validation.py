"""Column limits and domains of the campaign tables, checked row by row.

A row's ``_reason`` is the first rule it breaks, or null when valid. Lengths
count Unicode characters. Nulls in columns a table promises to fill are
violations too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointsmith.sources.tables import FILLED

LEDGER_STATUSES = ["success", "failed", "refunded"]
LEDGER_TYPES = ["redeem", "activity", "quiz", "initial"]


def _longer(c: str, n: int) -> tuple[Column, str]:
    return F.length(F.col(c)) > n, f"{c}_over_{n}_chars"


def rules(name: str) -> list[tuple[Column, str]]:
    """(violation condition, reason) pairs of one table, in checking order."""
    r: list[tuple[Column, str]] = [(F.col(c).isNull(), f"{c}_missing") for c in FILLED.get(name, [])]
    if name == "staff":
        r += [(F.col("employee_id") == "", "employee_id_empty"), _longer("employee_id", 50),
              _longer("name", 100), _longer("office", 100)]
    elif name == "quiz_scores":
        r += [(~F.col("quiz_index").between(1, 5), "quiz_index_out_of_range"),
              (~F.col("score").isin(0, 100), "score_not_0_or_100")]
    elif name == "points_ledger":
        r += [(~F.col("status").isin(LEDGER_STATUSES), "unknown_status"),
              (~F.col("type").isin(LEDGER_TYPES), "unknown_type"),
              _longer("employee_id", 50), _longer("user_name", 100), _longer("product_name", 200),
              _longer("remark", 500)]
    elif name in ("reward_products", "campaign_activities"):
        r += [(F.col("name") == "", "name_empty"), _longer("name", 200)]
    elif name == "app_settings":
        r += [_longer("config_key", 100)]
    return r


def validate_table(name: str, df: DataFrame) -> DataFrame:
    """``df`` with ``_reason``: the first broken rule, or null for a valid row."""
    reason = F.lit(None).cast("string")
    for cond, label in reversed(rules(name)):
        reason = F.when(F.coalesce(cond, F.lit(False)), F.lit(label)).otherwise(reason)
    return df.withColumn("_reason", reason)


TYPED_TABLE_LOAD_SQL = """
WITH s AS (SELECT 'staff' t, count(*) n, count(*) FILTER (WHERE NOT (
    activity_points IS NULL OR created_at IS NULL OR employee_id IS NULL OR id IS NULL OR initial_points IS NULL
    OR is_admin IS NULL OR name IS NULL OR office IS NULL OR points IS NULL OR quiz_score IS NULL
    OR total_score IS NULL OR updated_at IS NULL OR used_points IS NULL
    OR employee_id = '' OR length(employee_id) > 50 OR length(name) > 100 OR length(office) > 100)) v FROM staff),
q AS (SELECT 'quiz_scores' t, count(*) n, count(*) FILTER (WHERE NOT coalesce(
    created_at IS NULL OR employee_id IS NULL OR id IS NULL OR quiz_index IS NULL OR score IS NULL
    OR updated_at IS NULL OR user_id IS NULL OR quiz_index NOT BETWEEN 1 AND 5 OR score NOT IN (0, 100), false)) v
  FROM quiz_scores),
l AS (SELECT 'points_ledger' t, count(*) n, count(*) FILTER (WHERE NOT coalesce(
    created_at IS NULL OR employee_id IS NULL OR id IS NULL OR operator_id IS NULL OR points IS NULL
    OR product_id IS NULL OR product_name IS NULL OR remark IS NULL OR status IS NULL OR type IS NULL
    OR user_id IS NULL OR user_name IS NULL OR status NOT IN ('success','failed','refunded')
    OR type NOT IN ('redeem','activity','quiz','initial') OR length(employee_id) > 50 OR length(user_name) > 100
    OR length(product_name) > 200 OR length(remark) > 500, false)) v FROM points_ledger),
p AS (SELECT 'reward_products' t, count(*) n, count(*) FILTER (WHERE NOT coalesce(
    created_at IS NULL OR description IS NULL OR id IS NULL OR image IS NULL OR is_active IS NULL OR name IS NULL
    OR points IS NULL OR sort_order IS NULL OR stock IS NULL OR updated_at IS NULL
    OR name = '' OR length(name) > 200, false)) v FROM reward_products),
a AS (SELECT 'campaign_activities' t, count(*) n, count(*) FILTER (WHERE NOT coalesce(
    created_at IS NULL OR description IS NULL OR id IS NULL OR is_active IS NULL OR name IS NULL
    OR points IS NULL OR sort_order IS NULL OR updated_at IS NULL
    OR name = '' OR length(name) > 200, false)) v FROM campaign_activities),
c AS (SELECT 'app_settings' t, count(*) n, count(*) FILTER (WHERE NOT coalesce(
    config_key IS NULL OR created_at IS NULL OR id IS NULL OR updated_at IS NULL OR value IS NULL
    OR length(config_key) > 100, false)) v FROM app_settings)
SELECT t table_name, CAST(n AS BIGINT) rows_read, CAST(v AS BIGINT) rows_valid, CAST(n - v AS BIGINT) rows_quarantined
FROM (SELECT * FROM s UNION ALL SELECT * FROM q UNION ALL SELECT * FROM l UNION ALL SELECT * FROM p
      UNION ALL SELECT * FROM a UNION ALL SELECT * FROM c)
"""
