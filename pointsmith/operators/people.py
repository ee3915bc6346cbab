"""People and catalog maintenance: sign-in matching, patches, deletions, catalog and settings merges.

Each change set is a table of requests ordered by ``seq``. Where several
requests touch one key, the last qualifying one wins (``max_by`` over seq,
a combinable aggregate), so no key's requests are sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointsmith.functions.text import unicode_trim
from pointsmith.operators.common import live_rows, positions


def match_identities(claims: DataFrame, staff: DataFrame) -> DataFrame:
    """Per claim: the live person whose employee id and trimmed name equal the claim's, ignoring case."""
    emp = unicode_trim(F.col("employee_id"))
    name = unicode_trim(F.col("name"))
    c = claims.select("seq", "claimed_at", F.lower(emp).alias("_k"), F.lower(name).alias("_n"),
                      unicode_trim(F.col("office")).alias("_office"))
    people = (live_rows(staff).select(F.lower("employee_id").alias("_k"),
                                      F.lower(unicode_trim(F.col("name"))).alias("_n"),
                                      F.col("id").alias("user_id"))
              .groupBy("_k", "_n").agg(F.min("user_id").alias("user_id")))
    usable = (F.col("_k") != "") & (F.col("_n") != "")
    j = c.join(people, ["_k", "_n"], "left").withColumn(
        "user_id", F.when(usable, F.col("user_id")))
    matched = F.col("user_id").isNotNull()
    updated = matched & F.coalesce(F.col("_office") != "", F.lit(False))
    return j.select("seq", "user_id", matched.alias("matched"), updated.alias("office_updated"),
                    F.col("_office").alias("office"))


def apply_offices(staff: DataFrame, matches: DataFrame) -> DataFrame:
    """Staff with each matched person's office set from their last updating claim by seq."""
    last = (matches.filter("office_updated").groupBy("user_id")
            .agg(F.max_by("office", "seq").alias("_office")))
    j = staff.join(last, staff.id == last.user_id, "left")
    return j.select(*[F.coalesce("_office", "office").alias("office") if c == "office" else staff[c]
                      for c in staff.columns])


def patch_users(staff: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply edits (seq, user_id, field, value): ``name`` as given (may be empty), ``office`` trimmed.

    Only live people are edited; the last edit of each field per person wins.
    """
    value = F.when(F.col("field") == "office", unicode_trim(F.col("value"))).otherwise(F.col("value"))
    last = (changes.filter(F.col("field").isin("name", "office"))
            .groupBy("user_id").agg(
                F.max_by(value, F.when(F.col("field") == "name", F.col("seq"))).alias("_name"),
                F.max_by(value, F.when(F.col("field") == "office", F.col("seq"))).alias("_office"),
                F.max(F.when(F.col("field") == "name", F.lit(True))).alias("_has_name"),
                F.max(F.when(F.col("field") == "office", F.lit(True))).alias("_has_office")))
    j = staff.join(last, staff.id == last.user_id, "left")
    live = F.col("deleted_at").isNull()

    def pick(c: str):
        if c == "name":
            return F.when(live & F.coalesce("_has_name", F.lit(False)), F.col("_name")).otherwise(F.col("name"))
        if c == "office":
            return F.when(live & F.coalesce("_has_office", F.lit(False)), F.col("_office")).otherwise(
                F.col("office"))
        return staff[c]
    return j.select(*[pick(c).alias(c) for c in staff.columns])


def delete_users(staff: DataFrame, scores: DataFrame, ids: DataFrame, at) -> tuple[DataFrame, DataFrame]:
    """Soft-delete people (``ids``: user_id) and their quiz results; ledger rows are kept."""
    gone = ids.select(F.col("user_id").alias("_gid")).distinct()
    s = staff.join(gone, staff.id == gone._gid, "left")
    hit = F.col("_gid").isNotNull() & F.col("deleted_at").isNull()
    new_staff = s.select(*[F.when(hit, F.lit(at).cast("timestamp_ntz")).otherwise(F.col(c)).alias(c)
                           if c == "deleted_at" else staff[c] for c in staff.columns])
    q = scores.join(gone, scores.user_id == gone._gid, "left")
    qhit = F.col("_gid").isNotNull() & F.col("deleted_at").isNull()
    new_scores = q.select(*[F.when(qhit, F.lit(at).cast("timestamp_ntz")).otherwise(F.col(c)).alias(c)
                            if c == "deleted_at" else scores[c] for c in scores.columns])
    return new_staff, new_scores


def add_catalog_items(items: DataFrame, rows: DataFrame, at) -> tuple[DataFrame, DataFrame]:
    """Insert new items; a non-empty name and non-zero points are required (negative points pass).

    ``rows`` has (seq, name, description, points, ...). Returns ``(items, rejected)``;
    new ids follow the current maximum in seq order. An explicit
    ``is_active = false`` is honoured; a missing one means active.
    """
    name = F.coalesce(F.col("name"), F.lit(""))
    reason = (F.when(name == "", F.lit("name_required"))
              .when(F.coalesce(F.col("points"), F.lit(0)) == 0, F.lit("points_required")))
    checked = rows.withColumn("reason", reason)
    ok = checked.filter(F.col("reason").isNull())
    top = items.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    numbered = positions(ok, [F.col("seq")], F.floor(F.col("seq") / (1 << 16)), name="_pos")
    cols = []
    for f in items.schema.fields:
        c = f.name
        if c == "id":
            cols.append((F.lit(top) + F.col("_pos")).cast("bigint").alias("id"))
        elif c in ("created_at", "updated_at"):
            cols.append(F.lit(at).cast("timestamp_ntz").alias(c))
        elif c == "deleted_at":
            cols.append(F.lit(None).cast("timestamp_ntz").alias(c))
        elif c == "is_active":
            cols.append(F.coalesce(F.col("is_active"), F.lit(True)).alias(c))
        elif c in rows.columns:
            cols.append(F.col(c).cast(f.dataType).alias(c))
        elif c in ("stock", "sort_order", "points"):
            cols.append(F.lit(0).cast(f.dataType).alias(c))
        else:
            cols.append(F.lit("").cast(f.dataType).alias(c))
    return items.unionByName(numbered.select(*cols)), checked.filter(F.col("reason").isNotNull())


def patch_catalog(items: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply catalog patches (seq, id, name, description, points, is_active, stock, sort_order).

    Text fields change only if non-empty, points only if positive, the active
    flag only if given; ``stock`` (products) and ``sort_order`` are always
    overwritten by the last patch, so a patch that omits them sets 0.
    Patches of unknown or deleted items change nothing; they are returned with
    their ``reason``.
    """
    state = items.select(F.col("id").alias("_iid"), F.col("deleted_at").isNull().alias("_live"))
    known = changes.join(state, changes.id == state._iid, "left")
    rejected = known.filter(~F.coalesce("_live", F.lit(False))).select(
        "seq", "id", F.when(F.col("_iid").isNull(), "unknown_id").otherwise("deleted").alias("reason"))
    changes = known.filter("_live").select(*(changes[c] for c in changes.columns))
    seq = F.col("seq")
    aggs = [F.max_by("name", F.when(F.coalesce(F.col("name"), F.lit("")) != "", seq)).alias("_name"),
            F.max_by("points", F.when(F.col("points") > 0, seq)).alias("_points"),
            F.max_by("is_active", F.when(F.col("is_active").isNotNull(), seq)).alias("_active"),
            F.max_by(F.coalesce(F.col("sort_order"), F.lit(0)), seq).alias("_sort"),
            F.max(seq).alias("_last")]
    text = [c for c in ("description", "image") if c in items.columns and c in changes.columns]
    aggs += [F.max_by(c, F.when(F.coalesce(F.col(c), F.lit("")) != "", seq)).alias("_" + c) for c in text]
    has_stock = "stock" in items.columns
    if has_stock:
        aggs.append(F.max_by(F.coalesce(F.col("stock"), F.lit(0)), seq).alias("_stock"))
    last = changes.groupBy(F.col("id").alias("_pid")).agg(*aggs)
    j = items.join(last, items.id == last._pid, "left")
    hit = F.col("_last").isNotNull()

    def pick(c: str):
        if c == "name":
            return F.coalesce("_name", "name")
        if c == "points":
            return F.coalesce("_points", "points")
        if c == "is_active":
            return F.coalesce("_active", "is_active")
        if c == "sort_order":
            return F.when(hit, F.col("_sort")).otherwise(F.col("sort_order"))
        if c == "stock":
            return F.when(hit, F.col("_stock")).otherwise(F.col("stock"))
        if c in text:
            return F.coalesce("_" + c, c)
        return items[c]
    return j.select(*[pick(c).cast(items.schema[c].dataType).alias(c) for c in items.columns]), rejected


def delete_catalog_items(items: DataFrame, ids: DataFrame, at) -> tuple[DataFrame, DataFrame]:
    """Soft-delete items; unknown (or already deleted) ids are rejected."""
    gone = ids.select(F.col("id").alias("_gid")).distinct()
    live_ids = live_rows(items).select(F.col("id").alias("_gid"))
    rejected = gone.join(live_ids, "_gid", "left_anti").withColumnRenamed("_gid", "id")
    j = items.join(gone, items.id == gone._gid, "left")
    hit = F.col("_gid").isNotNull() & F.col("deleted_at").isNull()
    out = j.select(*[F.when(hit, F.lit(at).cast("timestamp_ntz")).otherwise(F.col(c)).alias(c)
                     if c == "deleted_at" else items[c] for c in items.columns])
    return out, rejected


def merge_settings(settings: DataFrame, rows: DataFrame, overwrite: bool, at) -> DataFrame:
    """Upsert settings (config_key, value), or with ``overwrite=False`` insert only absent keys.

    With several rows for one key the last (by ``seq``) wins. New keys get
    ids after the current maximum.
    """
    last = rows.groupBy("config_key").agg(F.max_by("value", "seq").alias("_value"),
                                         F.min("seq").alias("_seq"))
    j = settings.join(last, "config_key", "left")
    if overwrite:
        hit = F.col("_value").isNotNull()
        kept = j.select(*[F.when(hit, F.col("_value")).otherwise(F.col("value")).alias("value") if c == "value"
                          else F.when(hit, F.lit(at).cast("timestamp_ntz")).otherwise(F.col("updated_at"))
                          .alias("updated_at") if c == "updated_at" else F.col(c) for c in settings.columns])
    else:
        kept = settings
    fresh = last.join(settings.select("config_key"), "config_key", "left_anti")
    top = settings.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    numbered = positions(fresh, [F.col("_seq")], F.floor(F.col("_seq") / (1 << 16)), name="_pos")
    added = numbered.select((F.lit(top) + F.col("_pos")).cast("bigint").alias("id"),
                            F.lit(at).cast("timestamp_ntz").alias("created_at"),
                            F.lit(at).cast("timestamp_ntz").alias("updated_at"),
                            "config_key", F.col("_value").alias("value"))
    return kept.unionByName(added.select(*settings.columns))
