"""Operator refunds as a stream, with stock and balances current after every micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointsmith.operators.balances import less_refunds, point_balances
from pointsmith.operators.refunds import apply_refunds, refund_outcomes, returned_stock
from pointsmith.sources import sinks
from pointsmith.streaming.jobs import batch_path, read_batches, read_stream, run_batches

OUTCOMES = ("seq bigint, ledger_id bigint, endpoint string, operator_id bigint, outcome string, type string, "
            "product_id bigint, user_id bigint, points bigint, created_at timestamp_ntz")


def stream_refunds(spark: SparkSession, landing: str, staff: DataFrame, products: DataFrame, ledger: DataFrame,
                   out_dir: str, run_to_completion: bool = True,
                   max_files: int | None = 1) -> DataFrame:
    """Refund requests applied as they arrive; one row per request with the outcome that all of them together give.

    A ledger row gives back its points and stock in the first micro-batch that refunds it. If a request
    of lower ``seq`` for the same row comes in a later one, that request becomes the refunding one and the
    other is taken back, which changes no balance. Micro-batch ``n`` writes ``stock`` and ``balances`` from the
    snapshots of the one before, under its own number, so a replayed one gives the same again.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        decided = refund_outcomes(batch, ledger).persist()
        decided.write.mode("overwrite").parquet(batch_path(out_dir, "outcomes", batch_id))
        refunded = decided.filter(F.col("outcome") == "refunded")
        before = read_batches(spark, out_dir, "outcomes", OUTCOMES).filter(
            (F.col("batch") < batch_id) & (F.col("outcome") == "refunded"))
        fresh = refunded.join(before.select("ledger_id"), "ledger_id", "left_anti").persist()
        if batch_id == 0:
            stock, balances = products, point_balances(staff, ledger)
        else:
            stock, balances = (spark.read.parquet(batch_path(out_dir, t, batch_id - 1)) for t in ("stock", "balances"))
        returned_stock(stock, fresh).write.mode("overwrite").parquet(batch_path(out_dir, "stock", batch_id))
        less_refunds(balances, fresh).write.mode("overwrite").parquet(batch_path(out_dir, "balances", batch_id))
        fresh.unpersist()
        decided.unpersist()

    run_batches(read_stream(spark, landing, "refund_requests", max_files), out_dir, "refunds", handle, run_to_completion)
    outcomes = settled_outcomes(read_batches(spark, out_dir, "outcomes", OUTCOMES))
    if run_to_completion:
        sinks.write_table(apply_refunds(ledger, outcomes), out_dir, "points_ledger")
    return outcomes.select("seq", "ledger_id", "outcome", "user_id", "points")


def settled_outcomes(outcomes: DataFrame) -> DataFrame:
    """The outcomes of all micro-batches, with one refunding request for each ledger row: that of the lowest ``seq``."""
    first = (outcomes.filter(F.col("outcome") == "refunded").groupBy("ledger_id").agg(F.min("seq").alias("_first")))
    beaten = (F.col("outcome") == "refunded") & (F.col("seq") > F.col("_first"))
    return (outcomes.join(first, "ledger_id", "left")
            .withColumn("outcome", F.when(beaten, "not_successful").otherwise(F.col("outcome"))).drop("_first"))
