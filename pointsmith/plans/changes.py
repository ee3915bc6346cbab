"""Jobs that apply the operators' change requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointsmith.operators import changes
from pointsmith.session import fresh_dir
from pointsmith.sources import sinks
from pointsmith.sources.tables import read_tables

TABLES = {changes.USER: "staff", changes.PRODUCT: "reward_products", changes.ACTIVITY: "campaign_activities"}


def change_request_apply(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Apply all change requests in order; one row per request with its outcome and the row's values afterwards.

    Writes the new people, stage results and catalogs, and refused requests with their reason.
    """
    out_dir = out_dir or fresh_dir(spark, "change-requests")
    requests, scores = read_tables(spark, root, "change_requests", "quiz_scores")
    tables = dict(zip(TABLES, read_tables(spark, root, *TABLES.values()), strict=True))
    settled = sinks.write_table(changes.settle_requests(requests, tables), out_dir, "requests")
    for target, name in TABLES.items():
        sinks.write_table(changes.changed_table(settled, target, tables[target]), out_dir, name)
    sinks.write_table(changes.scores_without_deleted(settled, scores), out_dir, "quiz_scores")
    refused = settled.filter(F.col("row_id").isNull()).select("seq", F.col("outcome").alias("reason"))
    sinks.write_table(requests.join(refused, "seq"), out_dir, "refused")
    return changes.rows_afterwards(settled, tables).select(
        "seq", "outcome", "row_id", "name", "office", "points", "stock", "is_active", "sort_order")
