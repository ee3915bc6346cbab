"""Patches, deletions, catalog maintenance and settings merges on small hand-built tables.

All people, items and values below are made up for the tests.
"""

from __future__ import annotations

import datetime

from pointsmith.operators import people
from pointsmith.sources.tables import SCHEMAS

T0 = datetime.datetime(2026, 3, 2, 9, 0, 0)
T1 = datetime.datetime(2026, 3, 3, 9, 0, 0)


def staff(spark, rows):
    return spark.createDataFrame([(i, T0, T0, d, e, n, False, 0, 0, 0, 0, 0, 0, o) for i, e, n, o, d in rows],
                                 SCHEMAS["staff"])


def test_patch_keeps_name_untrimmed_and_trims_office(spark):
    s = staff(spark, [(1, "E1", "A", "", None), (2, "E2", "B", "x", T0)])
    edits = spark.createDataFrame([(1, 1, "name", "  New "), (2, 1, "office", "  Shenzhen　"),
                                   (3, 1, "name", ""), (4, 2, "name", "Gone")],
                                  "seq bigint, user_id bigint, field string, value string")
    got = {r.id: (r.name, r.office) for r in people.patch_users(s, edits).collect()}
    assert got == {1: ("", "Shenzhen"), 2: ("B", "x")}


def test_delete_soft_deletes_people_and_their_scores(spark):
    s = staff(spark, [(1, "E1", "A", "", None), (2, "E2", "B", "", None)])
    scores = spark.createDataFrame([(10, T0, T0, None, 1, "E1", 1, 100), (11, T0, T0, None, 2, "E2", 1, 100)],
                                   SCHEMAS["quiz_scores"])
    ids = spark.createDataFrame([(1,)], "user_id bigint")
    new_staff, new_scores = people.delete_users(s, scores, ids, T1)
    assert {r.id: r.deleted_at for r in new_staff.collect()} == {1: T1, 2: None}
    assert {r.id: r.deleted_at for r in new_scores.collect()} == {10: T1, 11: None}


def catalog(spark):
    return spark.createDataFrame([(1, T0, T0, None, "cup", "d", "img", 10, 5, True, 1),
                                  (2, T0, T0, None, "pen", "d", "img", 20, 7, False, 2)],
                                 SCHEMAS["reward_products"])


def test_create_requires_name_and_points_and_honours_false(spark):
    rows = spark.createDataFrame([(1, "bag", "", 30, False, 3), (2, "", "", 30, None, 4), (3, "hat", "", 0, None, 5),
                                  (4, "mug", "", -5, None, 6)],
                                 "seq bigint, name string, description string, points bigint, is_active boolean, "
                                 "sort_order bigint")
    items, rejected = people.add_catalog_items(catalog(spark), rows, T1)
    new = {r.name: (r.id, r.is_active, r.points) for r in items.filter("id > 2").collect()}
    assert new == {"bag": (3, False, 30), "mug": (4, True, -5)}
    assert {r.seq: r.reason for r in rejected.collect()} == {2: "name_required", 3: "points_required"}


def test_patch_overwrites_stock_and_order_always(spark):
    changes = spark.createDataFrame([(1, 1, "", "", 0, None, None, None), (2, 2, "ink", "", 25, True, 3, 9),
                                     (3, 7, "cap", "", 5, None, 1, 1), (4, 3, "hat", "", 5, None, 1, 1)],
                                    "seq bigint, id bigint, name string, description string, points bigint, "
                                    "is_active boolean, stock bigint, sort_order bigint")
    gone = spark.createDataFrame([(3, T0, T0, T1, "bag", "d", "img", 30, 4, True, 3)], SCHEMAS["reward_products"])
    items, rejected = people.patch_catalog(catalog(spark).unionByName(gone), changes)
    got = {r.id: (r.name, r.points, r.is_active, r.stock, r.sort_order) for r in items.collect()}
    assert got == {1: ("cup", 10, True, 0, 0), 2: ("ink", 25, True, 3, 9), 3: ("bag", 30, True, 4, 3)}
    assert {r.seq: r.reason for r in rejected.collect()} == {3: "unknown_id", 4: "deleted"}


def test_delete_rejects_unknown_ids(spark):
    ids = spark.createDataFrame([(2,), (9,)], "id bigint")
    items, rejected = people.delete_catalog_items(catalog(spark), ids, T1)
    assert {r.id: r.deleted_at for r in items.collect()} == {1: None, 2: T1}
    assert [r.id for r in rejected.collect()] == [9]


def test_settings_insert_only_and_overwrite(spark):
    current = spark.createDataFrame([(1, T0, T0, "activity_points_limit", "200")], SCHEMAS["app_settings"])
    rows = spark.createDataFrame([(1, "activity_points_limit", "0"), (2, "quiz_1_url", ""), (3, "quiz_1_url", "x")],
                                 "seq bigint, config_key string, value string")
    kept = {r.config_key: r.value for r in people.merge_settings(current, rows, False, T1).collect()}
    assert kept == {"activity_points_limit": "200", "quiz_1_url": "x"}
    over = {r.config_key: r.value for r in people.merge_settings(current, rows, True, T1).collect()}
    assert over == {"activity_points_limit": "0", "quiz_1_url": "x"}


def test_search_wildcards_and_literal_backslash(spark):
    from pointsmith.operators.listing import user_search
    s = staff(spark, [(1, "E001", "Ann\\Lee", "", None), (2, "E002", "anna", "", None), (3, "X9", "Bob", "", None)])
    assert sorted(r.user_id for r in user_search(s, "n\\L").collect()) == [1]
    assert sorted(r.user_id for r in user_search(s, "E00_").collect()) == [1, 2]
    assert sorted(r.user_id for r in user_search(s, "ANN").collect()) == [1, 2]
    assert sorted(r.user_id for r in user_search(s, "").collect()) == [1, 2, 3]


def test_stage_open_needs_well_formed_time(spark):
    from pointsmith.operators.listing import stage_open_status
    settings = spark.createDataFrame([(1, T0, T0, "quiz_1_open_time", "2026-03-02 9:00"),
                                      (2, T0, T0, "quiz_2_open_time", "2026/03/02 09:00"),
                                      (3, T0, T0, "quiz_3_open_time", "")], SCHEMAS["app_settings"])
    marks = spark.createDataFrame([(1, T0, "auto", 1, None, 1, True), (2, T1, "auto", 1, None, 1, True),
                                   (3, T1, "auto", 1, None, 2, True), (4, T1, "auto", 1, None, 3, True),
                                   (5, T1, "auto", 1, None, 7, True)], SCHEMAS["stage_marks"])
    got = {r.seq: r.open for r in stage_open_status(marks, settings).collect()}
    assert got == {1: False, 2: True, 3: False, 4: False, 5: False}


def test_percentile_index_rule(spark):
    from pointsmith.operators.requestlog import latency_summary
    rows = [(T0, "scan", 200, float(v), None) for v in (4, 1, 3, 2)] + [(T1, "scan", 200, None, None),
                                                                        (T1, "idle", 0, None, "timeout")]
    log = spark.createDataFrame(rows, SCHEMAS["request_log"])
    got = {r.endpoint: (r.requests, r.p50_ms, r.p90_ms, r.p99_ms, r.mean_ms) for r in latency_summary(log).collect()}
    assert got == {"scan": (5, 3.0, 4.0, 4.0, 2.5), "idle": (1, None, None, None, None)}


def test_sign_in_matches_trimmed_case_folded_claims_and_updates_office(spark):
    s = staff(spark, [(1, "E001", "Ann", "old", None), (2, "E002", "Bob", "keep", T0)])
    # Made-up sign-in claims: padded id and name, a wrong name, a deleted person, an empty office.
    claims = spark.createDataFrame([(1, T0, " e001 ", "ANN　", " Shenzhen "), (2, T0, "E001", "Anne", "X"),
                                    (3, T0, "E002", "Bob", "Y"), (4, T1, "E001", "ann", ""),
                                    (5, T1, "E001", "Ann", " Beijing")], SCHEMAS["identity_claims"])
    m = people.match_identities(claims, s)
    got = {r.seq: (r.user_id, r.matched, r.office_updated) for r in m.collect()}
    assert got == {1: (1, True, True), 2: (None, False, False), 3: (None, False, False),
                   4: (1, True, False), 5: (1, True, True)}
    offices = {r.id: r.office for r in people.apply_offices(s, m).collect()}
    assert offices == {1: "Beijing", 2: "keep"}
