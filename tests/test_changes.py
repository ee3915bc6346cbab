"""Change requests against a model that applies them one at a time."""

from __future__ import annotations

import datetime
import random

import pytest

from helpers import data_dir
from pointsmith.operators import changes
from pointsmith.plans import changes as jobs
from pointsmith.sources.tables import SCHEMAS, read_table
import serial_model as serial

T0 = datetime.datetime(2026, 3, 2, 9)
NAMES = {"staff": "user", "reward_products": "product", "campaign_activities": "activity"}


def by_id(df):
    return {r.id: r.asDict() for r in df.collect()}


def check(spark, root_tables, requests, out_dir, result):
    """The result and every written table equal those of the model."""
    tables = [by_id(df) for df in root_tables]
    want = serial.changes_serial([r.asDict() for r in requests.collect()], *tables)
    assert {r.seq: tuple(r)[1:] for r in result.collect()} == want
    for name, rows in zip(NAMES, tables, strict=True):
        got = by_id(spark.read.parquet(f"{out_dir}/{name}"))
        fields = {"name", "deleted_at", "office" if name == "staff" else "description"}
        fields |= {"staff": set(), "reward_products": {"points", "stock", "image", "is_active", "sort_order"},
                   "campaign_activities": {"points", "is_active", "sort_order"}}[name]
        assert {i: {c: r[c] for c in fields} for i, r in got.items()} == {i: {c: r[c] for c in fields} for i, r in rows.items()}
    return want, tables


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_change_requests_equal_serial(spark, out_root, scale):
    root, out = data_dir(scale), f"{out_root}/changes-{scale}"
    result = jobs.change_request_apply(spark, root, out_dir=out)
    requests = read_table(spark, root, "change_requests")
    want, tables = check(spark, [read_table(spark, root, t) for t in NAMES], requests, out, result)
    refused = {r.seq: r.reason for r in spark.read.parquet(f"{out}/refused").collect()}
    assert refused == {seq: w[0] for seq, w in want.items() if w[1] is None}
    live = {r.id for r in read_table(spark, root, "staff").collect() if r.deleted_at is None}
    gone = {i for i in live if tables[0][i]["deleted_at"] is not None}
    assert gone
    before = by_id(read_table(spark, root, "quiz_scores"))
    for i, r in by_id(spark.read.parquet(f"{out}/quiz_scores")).items():
        assert (r["deleted_at"] is not None) == (before[i]["deleted_at"] is not None or r["user_id"] in gone)


def test_interleaved_creates_edits_and_deletions_of_few_rows(spark, tmp_path, monkeypatch):
    """Random made-up requests for a handful of rows, many of which new, over several ranges of seq."""
    monkeypatch.setattr(changes, "SEQ_BUCKET", 7)
    rng = random.Random(11)

    def one(seq):
        target = rng.choice(["user", "product", "product", "activity"])
        action = rng.choice(["create", "update", "update", "update", "delete"])
        key = rng.randrange(1, 14)
        return (seq, T0 + datetime.timedelta(minutes=seq), 1, target, action, key if target == "user" else None,
                key if target != "user" and action != "create" else None, rng.choice([None, "", "A", "B ", "C"]),
                rng.choice([None, None, "", " 　", " HQ　"]), rng.choice([None, "", "text"]), rng.choice([None, "", "i.png"]),
                rng.choice([None, 0, -5, 7, 9]), rng.choice([None, 3, 4]), rng.choice([None, True, False]), rng.choice([None, 1, 2]))

    def item(i, deleted, *stock):
        return (i, T0, T0, deleted, f"item {i}", "old", *(["old.png"] if stock else []), 10, *stock, True, 5)

    tables = {
        "change_requests": [one(s) for s in rng.sample(range(200), 160)],
        "staff": [(i, T0, T0, T0 if i == 3 else None, f"E{i}", f"P{i}", False, 0, 1, 0, 0, 0, 1, "") for i in range(1, 6)],
        "quiz_scores": [(i, T0, T0, None, i, f"E{i}", 1, 100) for i in range(1, 6)],
        "reward_products": [item(i, T0 if i == 2 else None, 8) for i in (1, 2, 4)], "campaign_activities": [],
    }
    frames = {n: spark.createDataFrame(rows, SCHEMAS[n]) for n, rows in tables.items()}
    for name, df in frames.items():
        df.write.parquet(f"{tmp_path}/in/{name}.parquet")
    result = jobs.change_request_apply(spark, f"{tmp_path}/in", out_dir=f"{tmp_path}/out")
    want, _ = check(spark, [frames[n] for n in NAMES], frames["change_requests"], f"{tmp_path}/out", result)
    assert {w[0] for w in want.values()} == {"invalid", "not_found", "created", "updated", "deleted"}
