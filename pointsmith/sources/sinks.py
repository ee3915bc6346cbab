"""Sinks: Parquet snapshots, date-partitioned ledger appends, CSV and JSON reports."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pointsmith.operators.common import positions
from pointsmith.session import cut_lineage
from pointsmith.sources.tables import SCHEMAS

# Seq or id values per bucket when numbering appended rows in two levels.
ID_BUCKET = 1 << 16


def write_table(df: DataFrame, out_dir: str, name: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet under ``out_dir/name`` and return a scan of what was written.

    Returning the written table (not the plan) means later steps and the
    caller's action read the materialised result instead of recomputing it.
    """
    path = os.path.join(out_dir, name)
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def number_new_rows(ledger: DataFrame, rows: DataFrame, order: str = "_order",
                    id_col: str = "id") -> DataFrame:
    """Give ``rows`` fresh ids ``max(id) + 1, + 2, ...`` in ``order``, deterministically.

    The numbering is a two-level position (bucket counts, then a window per
    bucket), not one global window, so it runs on many tasks.
    """
    top = ledger.agg(F.coalesce(F.max(id_col), F.lit(0))).scalar()
    numbered = positions(rows, [F.col(order)], F.floor(F.col(order) / ID_BUCKET), name="_pos")
    return numbered.withColumn(id_col, (top + F.col("_pos")).cast("bigint")).drop("_pos", order)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to ``path`` to its end."""
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return mark.getFileSystem(spark._jsc.hadoopConfiguration()).exists(mark)


def append_ledger(ledger: DataFrame, rows: DataFrame, out_dir: str, name: str = "ledger_appends",
                  run: str = "first") -> DataFrame:
    """Append new ledger rows (with ``_order`` giving their order) under ``out_dir/name``.

    The rows of a run are kept apart under its name: they add to those of other runs, and a run that is
    tried again replaces its own. Ids follow the highest one of ``ledger`` and of the runs that ended before.
    Rows are partitioned by their ``created_at`` date, so daily reports prune to the days they read.
    Returns the run's rows in the ledger schema.
    """
    spark, schema, path = ledger.sparkSession, SCHEMAS["points_ledger"], os.path.join(out_dir, name)
    own, ended = os.path.join(path, f"run={run}"), os.path.join(out_dir, f"{name}_runs")
    ids = ledger.select("id")
    if is_complete(spark, ended):
        others = spark.read.parquet(ended).filter(F.col("run") != run)
        ids = ids.unionByName(others.select(F.col("last_id").alias("id")))
    numbered = number_new_rows(ids, rows)
    out = numbered.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields], F.to_date("created_at").alias("day"))
    out.write.mode("overwrite").partitionBy("day").parquet(own)
    added = spark.read.schema(schema).parquet(own).select(*schema.names)
    added.agg(F.lit(run).alias("run"), F.max("id").alias("last_id")).write.mode("append").parquet(ended)
    return added


def with_appended(ledger: DataFrame, out_dir: str, run: str, name: str = "ledger_appends") -> DataFrame:
    """``ledger`` with the rows that runs other than ``run`` have appended under ``out_dir/name``."""
    schema, spark = SCHEMAS["points_ledger"], ledger.sparkSession
    if not is_complete(spark, os.path.join(out_dir, f"{name}_runs")):
        return ledger
    added = spark.read.schema(f"{_ddl(schema)}, run string, day date").parquet(os.path.join(out_dir, name))
    return ledger.unionByName(added.filter(F.col("run") != run).select(*schema.names))


def _ddl(schema: StructType) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)


def write_partitioned_ledger(ledger: DataFrame, path: str) -> None:
    """Write the ledger as a fact table partitioned by ``created_at`` date (campaign-local, no shift).

    Rows are range-partitioned on (day, user_id, id), so one day is spread
    over as many tasks as its size needs (the unique id lets a range boundary
    split even the shared booth account's day), while each task writes files
    of one or two days only. Files are sorted by user_id so Parquet row-group
    statistics let per-person reads skip most of a day.
    """
    _by_day(ledger).write.mode("overwrite").partitionBy("day").parquet(path)


def _by_day(ledger: DataFrame) -> DataFrame:
    return (ledger.withColumn("day", F.to_date("created_at"))
            .repartitionByRange("day", "user_id", "id")
            .sortWithinPartitions("day", "user_id", "id"))


def read_days(spark: SparkSession, path: str, days: list[datetime.date]) -> DataFrame:
    """The given days of a ledger kept by day; the folders of other days are not opened."""
    ledger = spark.read.schema(f"{_ddl(SCHEMAS['points_ledger'])}, day date").parquet(path)
    return ledger.filter(F.col("day").isin(days))


def days_of(spark: SparkSession, path: str, ids: DataFrame) -> list[datetime.date]:
    """The days whose range of ids holds any of ``ids``. Only the id column is read, and one row per day is compared.

    Ids grow with time but for a few late rows, so requests for recent rows leave most days out.
    """
    ranges = (spark.read.schema("id bigint, day date").parquet(path).groupBy("day")
              .agg(F.min("id").alias("low"), F.max("id").alias("high")))
    hit = ids.distinct().join(F.broadcast(ranges), (F.col("id") >= F.col("low")) & (F.col("id") <= F.col("high")))
    return [r.day for r in hit.select("day").distinct().collect()]


def replace_days(rows: DataFrame, path: str) -> None:
    """Write the days in ``rows`` anew into a ledger kept by day; the files of all other days stay.

    The rows may come from the same days: they are written elsewhere first, then put in place.
    """
    kept = cut_lineage(rows, "days")
    (_by_day(kept).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))


def write_csv_with_bom(df: DataFrame, path: str, header: list[str]) -> None:
    """Write ``df`` as one UTF-8 CSV file whose first bytes are a byte-order mark and ``header``.

    The BOM is carried by the first header name, so the file stays a plain
    Spark CSV write. Empty strings are written as empty fields, and values
    are not trimmed.
    """
    renamed = df.toDF(*(["﻿" + header[0]] + header[1:]))
    (renamed.coalesce(1).write.mode("overwrite")
     .option("header", True).option("encoding", "UTF-8").option("escape", '"')
     .option("emptyValue", "").option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).option("lineSep", "\n")
     .csv(path))


def write_report_json(df: DataFrame, path: str) -> None:
    """Write a (one-row) nested report as JSON lines."""
    df.coalesce(1).write.mode("overwrite").json(path)
