"""State-changing jobs and approximate reports against SQL or exact figures."""

from __future__ import annotations

import pytest

from helpers import data_dir, duck, rows_of, sql_rows
from pointsmith.operators.validation import TYPED_TABLE_LOAD_SQL
from pointsmith.plans import maintenance, reports

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_maintenance_jobs_match_sql(spark, out_root, scale):
    root = data_dir(scale)
    con = duck(root)
    pairs = [(maintenance.typed_table_load, TYPED_TABLE_LOAD_SQL),
             (maintenance.ledger_date_partition, maintenance.LEDGER_DATE_PARTITION_SQL),
             (maintenance.roster_export_csv, maintenance.ROSTER_EXPORT_SQL),
             (maintenance.identity_match, maintenance.IDENTITY_MATCH_SQL)]
    for i, (job, sql) in enumerate(pairs):
        assert rows_of(job(spark, root, out_dir=f"{out_root}/mt-{scale}-{i}")) == sql_rows(con, sql)[1]


@pytest.mark.parametrize("scale", SCALES)
def test_approximate_percentiles_are_within_rank_bound(spark, scale):
    import duckdb
    root = data_dir(scale)
    got = {r.endpoint: r for r in reports.latency_percentiles_approx(spark, root).collect()}
    con = duckdb.connect()
    for ep, n in con.execute(f"SELECT endpoint, count(latency_ms) FROM '{root}/request_log.parquet' "
                             "GROUP BY 1").fetchall():
        assert got[ep].requests == n
        vals = [v for (v,) in con.execute(f"SELECT latency_ms FROM '{root}/request_log.parquet' WHERE endpoint "
                                          f"IS NOT DISTINCT FROM ? AND latency_ms IS NOT NULL ORDER BY 1", [ep])
                .fetchall()]
        for col, p in (("p50_ms", 0.5), ("p90_ms", 0.9), ("p99_ms", 0.99)):
            value = getattr(got[ep], col)
            if n == 0:
                assert value is None
                continue
            target = int(p * n)
            ranks = [i for i, x in enumerate(vals) if x == value]
            assert ranks and min(abs(i - target) for i in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("scale", SCALES)
def test_type_reach_estimate_is_close(spark, scale):
    import duckdb
    root = data_dir(scale)
    exact = dict(duckdb.connect().execute(
        f"SELECT type, count(DISTINCT employee_id) FILTER (WHERE status='success') FROM "
        f"'{root}/points_ledger.parquet' WHERE type <> 'quiz' GROUP BY 1").fetchall())
    for r in reports.type_reach_approx(spark, root).collect():
        e = exact[r.type]
        assert (r.participants == e) if e < 1000 else abs(r.participants - e) <= 0.05 * e


def test_roster_export_file_starts_with_bom_and_fixed_header(spark, out_root):
    import glob
    out = f"{out_root}/export-file"
    maintenance.roster_export_csv(spark, data_dir("sf0.001"), out_dir=out)
    files = glob.glob(f"{out}/csv/*.csv")
    assert len(files) == 1
    head = open(files[0], "rb").read().split(b"\n", 1)[0]
    assert head == b"\xef\xbb\xbf" + ",".join(maintenance.ROSTER_EXPORT_HEADER).encode("utf-8")
