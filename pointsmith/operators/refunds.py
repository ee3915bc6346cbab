"""Operator refunds: flip successful ledger rows to ``refunded`` and return stock.

Requests apply in seq order, but the only order dependence is that a row can
be refunded once: among the requests for one ledger row that pass the
lookup and type checks, the earliest one refunds a successful row and every
later one finds it no longer successful. That is a ``min(seq)`` per ledger
id, not a sequential loop. No compensating row is added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointsmith.operators.common import ACTIVITY, REDEEM, REFUNDED, SUCCESS
from pointsmith.operators.limits import bounded_broadcast
from pointsmith.operators.remarks import ACTIVITY_REFUND_REMARK, ENTRY_REFUND_REMARK


def refund_outcomes(requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per request: not_found, wrong_type, not_successful or refunded (first failure wins), with its ledger row's data."""
    # Only the rows asked for are joined; while they are few, the ledger is not shuffled for them.
    asked = bounded_broadcast(requests.select(F.col("ledger_id").alias("id")).distinct())
    rows = ledger.join(asked, "id", "left_semi").select(F.col("id").alias("ledger_id"), F.col("type").alias("_type"),
                         F.col("status").alias("_status"), "product_id", "user_id", "points", "created_at",
                         F.lit(True).alias("_hit"))
    j = requests.join(rows, "ledger_id", "left")
    found = F.col("_hit").isNotNull()
    wrong = (F.col("endpoint") == ACTIVITY) & ~F.coalesce(F.col("_type") == ACTIVITY, F.lit(False))
    j = j.withColumn("_found", found).withColumn("_wrong", wrong)
    first = (j.filter(F.col("_found") & ~F.col("_wrong")).groupBy("ledger_id")
             .agg(F.min("seq").alias("_first")))
    j = j.join(first, "ledger_id", "left")
    outcome = (F.when(~F.col("_found"), F.lit("not_found"))
               .when(F.col("_wrong"), F.lit("wrong_type"))
               .when((F.col("_status") == SUCCESS) & (F.col("seq") == F.col("_first")), F.lit("refunded"))
               .otherwise(F.lit("not_successful")))
    return j.select("seq", "ledger_id", "endpoint", "operator_id", outcome.alias("outcome"),
                    F.col("_type").alias("type"), "product_id", "user_id", "points", "created_at")


def apply_refunds(ledger: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The ledger with refunded rows flipped and their remark naming the operator."""
    done = outcomes.filter(F.col("outcome") == "refunded").select(
        F.col("ledger_id").alias("_id"), F.col("endpoint").alias("_ep"), F.col("operator_id").alias("_op"))
    j = ledger.join(done, ledger.id == done._id, "left")
    hit = F.col("_id").isNotNull()
    remark = F.when(F.col("_ep") == ACTIVITY, F.format_string(
        ACTIVITY_REFUND_REMARK, F.col("_op"))).otherwise(
        F.format_string(ENTRY_REFUND_REMARK, F.col("_op")))
    return j.select(*[F.when(hit, F.lit(REFUNDED)).otherwise(F.col("status")).alias("status") if c == "status"
                      else F.when(hit, remark).otherwise(F.col("remark")).alias("remark") if c == "remark"
                      else F.col(c) for c in ledger.columns])


def restated_days(outcomes: DataFrame, ledger: DataFrame) -> DataFrame:
    """Successful rows and points by day and type before and after the refunds, where there are any.

    ``ledger`` is as it was before, with its ``day``; other days than those with refunds may be missing.
    """
    back = (outcomes.filter(F.col("outcome") == "refunded").groupBy(F.to_date("created_at").alias("day"), "type")
            .agg(F.count(F.lit(1)).alias("refunded"), F.sum("points").alias("_points")))
    before = (ledger.filter(F.col("status") == SUCCESS).groupBy("day", "type")
              .agg(F.count(F.lit(1)).alias("success_before"), F.sum("points").alias("points_before")))
    return back.join(before, ["day", "type"]).select(
        "day", "type", "refunded", "success_before", (F.col("success_before") - F.col("refunded")).alias("success_after"),
        "points_before", (F.col("points_before") - F.col("_points")).alias("points_after"))


REFUND_RESTATEMENT_SQL = """
WITH r AS (SELECT DISTINCT l.id FROM refund_requests q JOIN points_ledger l ON l.id = q.ledger_id
           WHERE l.status = 'success' AND (q.endpoint <> 'activity' OR l.type = 'activity'))
SELECT CAST(l.created_at AS DATE) AS day, l.type, CAST(count(r.id) AS BIGINT) AS refunded,
  CAST(count(*) AS BIGINT) AS success_before, CAST(count(*) - count(r.id) AS BIGINT) AS success_after,
  CAST(sum(l.points) AS BIGINT) AS points_before,
  CAST(coalesce(sum(l.points) FILTER (r.id IS NULL), 0) AS BIGINT) AS points_after
FROM points_ledger l LEFT JOIN r ON r.id = l.id WHERE l.status = 'success' GROUP BY 1, 2 HAVING count(r.id) > 0
"""


def returned_stock(products: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Product stock after refunds: +1 per refunded redeem (or untyped) row of a live product."""
    back = (outcomes.filter((F.col("outcome") == "refunded")
                            & (F.col("type").isin(REDEEM, "") | F.col("type").isNull()))
            .groupBy("product_id").agg(F.count(F.lit(1)).alias("_back")))
    j = products.join(back, products.id == back.product_id, "left")
    live = F.col("deleted_at").isNull()
    stock = F.col("stock") + F.when(live, F.coalesce("_back", F.lit(0))).otherwise(F.lit(0))
    return j.select(*[stock.cast("bigint").alias("stock") if c == "stock" else products[c]
                      for c in products.columns])


REFUND_APPLY_SQL = """
WITH r AS (SELECT q.seq, q.ledger_id, l.status, l.id IS NOT NULL AS found,
             (q.endpoint = 'activity' AND coalesce(l.type, '') <> 'activity') AS wrong
           FROM refund_requests q LEFT JOIN points_ledger l ON l.id = q.ledger_id),
f AS (SELECT ledger_id, min(seq) AS first_seq FROM r WHERE found AND NOT wrong GROUP BY ledger_id)
SELECT r.seq, r.ledger_id, CASE WHEN NOT r.found THEN 'not_found' WHEN r.wrong THEN 'wrong_type'
  WHEN r.status = 'success' AND r.seq = f.first_seq THEN 'refunded' ELSE 'not_successful' END AS outcome
FROM r LEFT JOIN f ON f.ledger_id = r.ledger_id
"""
