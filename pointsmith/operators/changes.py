"""Operators' creates, edits and deletions of people and catalog items, applied in order.

A request can only fail for its row not being live at its turn. Ids are never used twice, so every
row is live in one span: from its creation, or from the start, up to its first deletion. With these
spans each request is checked on its own, and the requests of one row are never walked in turn.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointsmith.functions.text import unicode_trim
from pointsmith.operators.common import positions
from pointsmith.operators.folds import SEQ_BUCKET

USER, PRODUCT, ACTIVITY = "user", "product", "activity"
FIELDS = ["name", "office", "description", "image", "points", "stock", "is_active", "sort_order"]
KEY = ["target", "row_id"]
# A seq before any request's: the birth of rows that are there from the start.
FROM_START = -(2 ** 63)


def _all(tables: dict[str, DataFrame], columns: dict[str, Column]) -> DataFrame:
    """The tables under one another, with their ``target`` and the given columns."""
    parts = [df.select(F.lit(t).alias("target"), *(c.alias(a) for a, c in columns.items())) for t, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def _is_invalid() -> Column:
    user, action = F.col("target") == USER, F.col("action")
    no_name = F.coalesce(F.col("name"), F.lit("")) == ""
    no_points = F.coalesce(F.col("points"), F.lit(0)) == 0
    create = (action == "create") & (user | no_name | no_points)
    update = (action == "update") & user & (F.col("office") == "")
    known = F.col("target").isin(USER, PRODUCT, ACTIVITY) & action.isin("create", "update", "delete")
    return F.coalesce(create | update, F.lit(False)) | ~F.coalesce(known, F.lit(False))


def _assigned() -> dict[str, Column]:
    """What a successful request writes into each field; null leaves a field as it is."""
    user, action = F.col("target") == USER, F.col("action")
    create, writes = action == "create", action != "delete"

    def text(c: str) -> Column:  # empty text is only written into a new item
        return F.when(create, F.coalesce(F.col(c), F.lit(""))).when(F.col(c) != "", F.col(c))

    fields = {
        "name": F.when(user, F.col("name")).otherwise(text("name")),
        "office": F.when(user, unicode_trim(F.col("office"))),
        "description": F.when(~user, text("description")),
        "image": F.when(F.col("target") == PRODUCT, text("image")),
        "points": F.when(~user & (create | (F.col("points") > 0)), F.col("points")),
        "stock": F.when(F.col("target") == PRODUCT, F.coalesce("stock", F.lit(0))),
        "is_active": F.when(~user, F.when(create, F.coalesce("is_active", F.lit(True))).otherwise(F.col("is_active"))),
        "sort_order": F.when(~user, F.coalesce("sort_order", F.lit(0))),
    }
    return {name: F.when(writes, value) for name, value in fields.items()}


def settle_requests(requests: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Each request's ``outcome``, its ``row_id`` unless it is refused, and the fields that it writes.

    ``tables`` holds the people under ``user`` and the catalogs under ``product`` and ``activity``. A new
    item's id follows the highest of its catalog, deleted rows included, in the order of the requests.
    """
    fields = [F.when(~F.col("invalid"), value).alias(name) for name, value in _assigned().items()]
    asked = requests.withColumn("invalid", _is_invalid()).select(
        "seq", "target", "action", "invalid", F.col("requested_at").alias("at"), F.col("operator_id"),
        F.when(F.col("target") == USER, F.col("user_id")).otherwise(F.col("item_id")).alias("row_id"), *fields)
    new = positions(asked.filter((F.col("action") == "create") & ~F.col("invalid")), [F.col("seq")],
                    F.floor(F.col("seq") / SEQ_BUCKET), ["target"], "nth")
    tops = _all({t: df.agg(F.max("id").alias("id")) for t, df in tables.items()}, {"top": F.coalesce("id", F.lit(0))})
    new = new.join(F.broadcast(tops), "target").withColumn("row_id", F.col("top") + F.col("nth")).drop("top", "nth")
    named = asked.filter((F.col("action") != "create") & ~F.col("invalid"))
    wanted = named.select(*KEY).distinct()
    born = (_all(tables, {"row_id": F.col("id"), "deleted_at": F.col("deleted_at")}).filter(F.col("deleted_at").isNull())
            .select(*KEY, F.lit(FROM_START).alias("born")).join(wanted, KEY, "left_semi")
            .unionByName(new.select(*KEY, F.col("seq").alias("born"))))
    died = (named.filter(F.col("action") == "delete").join(born, KEY).filter(F.col("seq") > F.col("born"))
            .groupBy(*KEY).agg(F.min("seq").alias("died")))
    spans = born.join(died, KEY, "left")
    found = named.join(spans, KEY, "left").withColumn(
        "live", F.coalesce((F.col("seq") > F.col("born")) & F.coalesce(F.col("seq") <= F.col("died"), F.lit(True)), F.lit(False)))
    past = F.when(F.col("action") == "delete", "deleted").otherwise("updated")
    settled = found.withColumn("outcome", F.when(F.col("live"), past).otherwise("not_found")).drop("born", "died", "live")
    settled = (settled.unionByName(new.withColumn("outcome", F.lit("created")))
               .unionByName(asked.filter("invalid").withColumn("outcome", F.lit("invalid"))))
    done = ~F.col("outcome").isin("invalid", "not_found")
    return settled.select("seq", "target", "outcome", "at", "operator_id",
                          *(F.when(done, F.col(c)).alias(c) for c in ["row_id", *FIELDS]))


def _done(settled: DataFrame) -> DataFrame:
    return settled.filter(F.col("row_id").isNotNull())


def rows_afterwards(settled: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per request: its outcome and the values that its row has right after it, null if it is refused.

    A field's value is the one written last. It is looked up within a range of requests first, and then in
    the last values of earlier ranges, so that a row with very many requests is spread over tasks.
    """
    done = _done(settled).withColumn("_range", F.floor(F.col("seq") / SEQ_BUCKET))
    within = Window.partitionBy(*KEY, "_range").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*KEY).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    lasts = done.groupBy(*KEY, "_range").agg(*_last_written())
    carried = lasts.select(*KEY, "_range", *(F.last(c, True).over(earlier).alias(f"_{c}") for c in FIELDS))
    now = done.select("seq", "outcome", *KEY, "_range", *(F.last(c, True).over(within).alias(c) for c in FIELDS)).join(
        carried, [*KEY, "_range"])
    start = _all({t: df.select("id", *(F.col(c) if c in df.columns and _kept(t, c) else F.lit(None).alias(c) for c in FIELDS))
                  for t, df in tables.items()}, {"row_id": F.col("id"), **{f"{c}_0": F.col(c) for c in FIELDS}})
    start = start.join(done.select(*KEY).distinct(), KEY, "left_semi")
    values = [F.coalesce(c, f"_{c}", f"{c}_0").alias(c) for c in FIELDS]
    refused = settled.filter(F.col("row_id").isNull()).select("seq", "outcome", "row_id", *FIELDS)
    return now.join(start, KEY, "left").select("seq", "outcome", "row_id", *values).unionByName(refused)


def _kept(target: str, field: str) -> bool:
    """People have points of their own, which no request touches."""
    return target != USER or field in ("name", "office")


def _last_written() -> list[Column]:
    return [F.max_by(c, F.when(F.col(c).isNotNull(), F.col("seq"))).alias(c) for c in FIELDS]


def changed_table(settled: DataFrame, target: str, table: DataFrame) -> DataFrame:
    """``table`` after all requests: edited and new rows, and deleted ones with the time of their deletion."""
    seq = F.col("seq")
    written = F.when(F.col("outcome") != "deleted", seq)
    last = _done(settled).filter(F.col("target") == target).groupBy("row_id").agg(
        *_last_written(), F.max_by("at", written).alias("updated_at"), F.max(F.when(F.col("outcome") == "deleted", F.col("at"))).alias("deleted_at"),
        F.max(F.when(F.col("outcome") == "created", F.col("at"))).alias("created_at"))
    last = last.select(F.col("row_id").alias("_id"), *(F.col(c).alias(f"_{c}") for c in last.columns if c != "row_id"))
    joined = table.join(last, F.col("id") == F.col("_id"), "full")
    given = {c for c in last.columns if c.startswith("_")} - {f"_{c}" for c in FIELDS if not _kept(target, c)}
    values = {c: F.coalesce(f"_{c}", c) if f"_{c}" in given else F.col(c) for c in table.columns}
    return joined.select(*(values[f.name].cast(f.dataType).alias(f.name) for f in table.schema.fields))


def scores_without_deleted(settled: DataFrame, scores: DataFrame) -> DataFrame:
    """Stage results, with those of deleted people deleted at the same time."""
    gone = (_done(settled).filter((F.col("target") == USER) & (F.col("outcome") == "deleted"))
            .select(F.col("row_id").alias("_gone"), F.col("at").alias("_at")))
    joined = scores.join(gone, F.col("user_id") == F.col("_gone"), "left")
    return joined.select(*(F.coalesce("deleted_at", "_at").alias(c) if c == "deleted_at" else F.col(c) for c in scores.columns))
