"""Typed scans of the campaign tables.

Every table has a declared schema; nothing is inferred. Reading with an
explicit schema keeps column pruning and filter pushdown at the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_audit = [
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("deleted_at", T.TimestampNTZType()),
]


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


L, S, I, B, TS, BIN = (T.LongType(), T.StringType(), T.IntegerType(), T.BooleanType(),
                       T.TimestampNTZType(), T.BinaryType())

SCHEMAS: dict[str, T.StructType] = {
    "staff": _struct(("id", L), ("created_at", TS), ("updated_at", TS), ("deleted_at", TS),
                     ("employee_id", S), ("name", S), ("is_admin", B), ("total_score", L),
                     ("points", L), ("activity_points", L), ("used_points", L),
                     ("quiz_score", L), ("initial_points", L), ("office", S)),
    "quiz_scores": _struct(("id", L), ("created_at", TS), ("updated_at", TS), ("deleted_at", TS),
                           ("user_id", L), ("employee_id", S), ("quiz_index", I), ("score", I)),
    "points_ledger": _struct(("id", L), ("created_at", TS), ("user_id", L), ("employee_id", S),
                             ("user_name", S), ("product_id", L), ("product_name", S),
                             ("points", L), ("status", S), ("type", S), ("remark", S),
                             ("operator_id", L)),
    "reward_products": _struct(("id", L), ("created_at", TS), ("updated_at", TS), ("deleted_at", TS),
                               ("name", S), ("description", S), ("image", S), ("points", L),
                               ("stock", L), ("is_active", B), ("sort_order", L)),
    "campaign_activities": _struct(("id", L), ("created_at", TS), ("updated_at", TS),
                                   ("deleted_at", TS), ("name", S), ("description", S),
                                   ("points", L), ("is_active", B), ("sort_order", L)),
    "app_settings": _struct(("id", L), ("created_at", TS), ("updated_at", TS),
                            ("config_key", S), ("value", S)),
    "scan_requests": _struct(("seq", L), ("scanned_at", TS), ("endpoint", S), ("qr_data", S),
                             ("item_id", L), ("operator_id", L)),
    "refund_requests": _struct(("seq", L), ("requested_at", TS), ("endpoint", S),
                               ("ledger_id", L), ("operator_id", L)),
    "stage_marks": _struct(("seq", L), ("marked_at", TS), ("source", S), ("user_id", L),
                           ("employee_id", S), ("quiz_index", I), ("passed", B)),
    "identity_claims": _struct(("seq", L), ("claimed_at", TS), ("employee_id", S),
                               ("name", S), ("office", S)),
    "change_requests": _struct(("seq", L), ("requested_at", TS), ("operator_id", L), ("target", S), ("action", S),
                               ("user_id", L), ("item_id", L), ("name", S), ("office", S), ("description", S),
                               ("image", S), ("points", L), ("stock", L), ("is_active", B), ("sort_order", L)),
    "upload_files": _struct(("path", S), ("uploaded_at", TS), ("kind", S), ("stage", I),
                            ("content", BIN)),
    "request_log": _struct(("ts", TS), ("endpoint", S), ("status", I), ("latency_ms", T.DoubleType()),
                           ("error", S)),
}

# Columns each table promises to fill; a null there makes a row invalid.
FILLED: dict[str, list[str]] = {
    "staff": ["activity_points", "created_at", "employee_id", "id", "initial_points", "is_admin",
              "name", "office", "points", "quiz_score", "total_score", "updated_at", "used_points"],
    "quiz_scores": ["created_at", "employee_id", "id", "quiz_index", "score", "updated_at", "user_id"],
    "points_ledger": ["created_at", "employee_id", "id", "operator_id", "points", "product_id",
                      "product_name", "remark", "status", "type", "user_id", "user_name"],
    "reward_products": ["created_at", "description", "id", "image", "is_active", "name", "points",
                        "sort_order", "stock", "updated_at"],
    "campaign_activities": ["created_at", "description", "id", "is_active", "name", "points",
                            "sort_order", "updated_at"],
    "app_settings": ["config_key", "created_at", "id", "updated_at", "value"],
}

STATE_TABLES = ["staff", "quiz_scores", "points_ledger", "reward_products",
                "campaign_activities", "app_settings"]


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Typed scan of one table, e.g. ``read_table(spark, '/data/campaign', 'staff')``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]
