"""Mixing sources to target weights by repeating and sampling whole documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointsmith.llm.words import word_count
from pointsmith.operators.common import positions
from pointsmith.session import cut_lineage

MAX_RATE = 3
SEED = 20260302
# Steps of the hashed draw that decides on a document's extra copy, and how many of them are summed up at once.
DRAWS, STRIDE = 1 << 16, 1 << 8


def cycled_weights(sources: DataFrame, cycle: tuple[int, ...] = (5, 2, 1), source: str = "source") -> DataFrame:
    """One row per distinct source with ``weight``: the cycle's values dealt in code-point order, null last."""
    names = sources.select(F.col(source).alias("source")).distinct()
    # Ranges by first characters keep the numbering of very many sources out of a single task.
    numbered = positions(names, [F.col("source").asc_nulls_last()],
                         F.coalesce(F.concat(F.lit("0"), F.substring("source", 1, 3)), F.lit("1")))
    pick = F.element_at(F.array(*map(F.lit, cycle)), ((F.col("position") - 1) % len(cycle) + 1).cast("int"))
    return numbered.select("source", pick.cast("double").alias("weight"))


def source_targets(totals: DataFrame, weights: DataFrame, max_rate: float = MAX_RATE) -> DataFrame:
    """Per source: ``source_size``, ``target`` and ``rate = target / source_size``.

    ``totals`` has ``source`` and ``source_size``, ``weights`` has ``source`` and
    ``weight``. Targets share the total size by weight. A target stops at
    ``max_rate`` times its source's size, and the excess is shared again by weight
    among the others until none is above. A source without a weight, or of size 0,
    gets 0.
    """
    w = weights.groupBy(F.col("source").alias("_s")).agg(F.max("weight").alias("weight"))
    table = cut_lineage(
        totals.join(w, F.col("source").eqNullSafe(F.col("_s")), "left")
        .select("source", "source_size", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight"),
                (F.col("source_size") * float(max_rate)).alias("cap")), "mix-sources")
    total, all_weights = table.agg(F.sum("source_size"), F.sum("weight")).first()
    level = (total or 0) / all_weights if all_weights else 0.0
    while True:  # each pass caps at least one more source, else it ends
        over = F.col("cap") < level * F.col("weight")
        capped, free = table.agg(F.sum(F.when(over, F.col("cap")).otherwise(0.0)),
                                 F.sum(F.when(over, 0.0).otherwise(F.col("weight")))).first()
        following = (total - capped) / free if free else level
        if following <= level * (1 + 1e-12):
            break
        level = following
    target = F.least(F.col("cap"), F.lit(float(level)) * F.col("weight"))
    return table.select("source", "source_size", target.alias("target"),
                        F.when(F.col("source_size") > 0, target / F.col("source_size")).otherwise(0.0).alias("rate"))


def draw(*key: Column, seed: int = SEED) -> Column:
    """A hash of ``key``, even over 0 to ``DRAWS - 1``; the same on every run."""
    return F.pmod(F.xxhash64(F.lit(seed), *key), F.lit(DRAWS))


def source_rates(drawn: DataFrame, weights: DataFrame | None, max_rate: float) -> DataFrame:
    """Per source: ``source_size``, ``target``, ``whole`` copies of each document, and the ``bar`` for one more.

    ``drawn`` has ``source``, ``draw`` and ``size``. Documents drawn below the bar
    get the extra copy. The bar lies where the fraction of the rate puts it, moved
    to the draw at which the extra copies' size comes nearest to what the target
    asks: a few very long documents would otherwise throw a small source far off.
    A source holds at most ``DRAWS`` sums, however many documents it has. They are run up
    in two steps, over strides and within each, so that no task takes a whole large source.
    """
    sums = cut_lineage(drawn.groupBy("source", "draw").agg(F.sum("size").cast("bigint").alias("size")), "mix-draws")
    totals = sums.groupBy("source").agg(F.sum("size").cast("bigint").alias("source_size"))
    targets = cut_lineage(source_targets(totals, weights or cycled_weights(sums), max_rate)
                          .withColumnRenamed("source", "_s"), "mix-targets")
    extra = F.col("target") - F.floor("rate") * F.col("source_size")
    stride = F.floor(F.col("draw") / STRIDE).alias("stride")
    before = F.sum("size").over(Window.partitionBy("source").orderBy("stride")) - F.col("size")
    starts = sums.groupBy("source", stride).agg(F.sum("size").alias("size")).select(
        F.col("source").alias("_source"), F.col("stride").alias("_stride"), before.alias("before"))
    within = F.sum("size").over(Window.partitionBy("source", "stride").orderBy("draw"))
    bars = (sums.select("source", "draw", "size", stride).withColumn("within", within)
            .join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("stride") == F.col("_stride")))
            .select("source", "draw", (F.col("before") + F.col("within")).alias("below"))
            .join(targets, F.col("source").eqNullSafe(F.col("_s")))
            .groupBy("_s", "source_size", "target", "rate")
            .agg(F.min(F.struct(F.abs(F.col("below") - extra).alias("off"), (F.col("draw") + 1).alias("bar")))
                 .alias("best")))
    bar = F.when(F.col("best.off") < extra, F.col("best.bar")).otherwise(0)
    return cut_lineage(bars.select("_s", "source_size", "target", F.floor("rate").alias("whole"), bar.alias("bar")),
                       "mix-rates")


def plan(docs: DataFrame, weights: DataFrame | None = None, max_rate: float = MAX_RATE, seed: int = SEED,
         text: str = "text", source: str = "source", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target`` and ``copies`` of every document.

    Size is the number of words; a null text has size 0. Null is a source of
    its own. Only these narrow columns are shuffled. Repeated rows get equal
    copies, and reruns agree.
    """
    sizes = cut_lineage(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                                    word_count(F.col(text)).alias("size"),
                                    draw(F.col(doc_id), seed=seed).alias("draw")), "mix-sizes")
    # The rates are a written table: Spark broadcasts it while its size allows and splits hot sources otherwise.
    rates = source_rates(sizes, weights, max_rate)
    return (sizes.join(rates, F.col("source").eqNullSafe(F.col("_s")), "left")
            .select("doc_id", "size", "source_size", "target", _copies(F.col("draw"), F.col("whole"), F.col("bar")).alias("copies")))


def _copies(drawn: Column, whole: Column, bar: Column) -> Column:
    return F.coalesce(whole + (drawn < bar).cast("int"), F.lit(0)).cast("bigint")


def mix(docs: DataFrame, weights: DataFrame | None = None, max_rate: float = MAX_RATE, seed: int = SEED,
        text: str = "text", source: str = "source", doc_id: str = "doc_id") -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as its source's rate asks, columns unchanged.

    Documents meet only their source's rate, so texts are not shuffled while the
    table of rates is small enough to broadcast.
    """
    drawn = docs.select(F.col(source).alias("source"), draw(F.col(doc_id), seed=seed).alias("draw"),
                        word_count(F.col(text)).alias("size"))
    rates = source_rates(drawn, weights, max_rate)
    names = {c: f"_own_{i}" for i, c in enumerate(docs.columns)}
    own = docs.select(*(F.col(f"`{c}`").alias(a) for c, a in names.items()))
    n = _copies(draw(F.col(names[doc_id]), seed=seed), F.col("whole"), F.col("bar")).cast("int")
    return (own.join(rates, F.col(names[source]).eqNullSafe(F.col("_s")), "left")
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(True), n)))
            .select(*(F.col(a).alias(c) for c, a in names.items())))
