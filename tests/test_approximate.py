"""Approximate reports against exact brute-force answers."""

from __future__ import annotations

from conftest import data_root, duck_for

from searchlens.functions import classify
from searchlens.plans import reports
from searchlens.sources import tables


def test_approx_distinct_candidates_within_five_percent(spark):
    for scale in ("sf0.01", "odd"):
        root = data_root(scale)
        exact = {(r[0], r[1]): r[2] for r in duck_for(root).execute(reports.EXACT_DISTINCT_CANDIDATES_SQL).fetchall()}
        got = {(r[0], r[1]): r[2] for r in
               reports.approx_distinct_candidates(tables.read_events(spark, root)).collect()}
        assert got.keys() == exact.keys()
        for k, v in exact.items():
            assert abs(got[k] - v) <= 0.05 * v, (k, got[k], v)


def test_position_quantiles_meet_rank_error_bound(spark):
    root = data_root("sf0.01")
    act = tables.read_activity(spark, root)
    values: dict = {}
    for r in act.where(classify.is_good_fit() & act.ranking_position.isNotNull()) \
            .select("model_version", "ranking_position").collect():
        values.setdefault(r[0], []).append(r[1])
    got = reports.approx_position_quantiles(act).collect()
    assert {r["model_version"] for r in got} == set(values)
    for r in got:
        vals = values[r["model_version"]]
        n = len(vals)
        assert r["n_rows"] == n
        for q, p in ((0.5, r["p50"]), (0.9, r["p90"])):
            assert p in vals
            below = sum(v < p for v in vals) / n
            at_or_below = sum(v <= p for v in vals) / n
            # p is a q-quantile up to the allowed slack (ties make the share jump)
            assert below - (0.01 + 1 / n) <= q <= at_or_below + 0.01 + 1 / n


def test_api_latency_report_against_brute_force(spark):
    from searchlens.plans import api_log
    root = data_root("sf0.01")
    log = tables.read_api_log(spark, root)
    calls = api_log.pair_halves(log)
    values: dict = {}
    for r in calls.select("service", "endpoint", "year", "month", "day", "latency_ms", "status_code").collect():
        values.setdefault((r[0], r[1], r[2], r[3], r[4]), []).append((r[5], r[6]))
    got = api_log.api_latency_by_endpoint(log).collect()
    assert len(got) == len(values)
    for r in got:
        rows = values[(r["service"], r["endpoint"], r["day"].year, r["day"].month, r["day"].day)]
        assert r["calls"] == len(rows)
        assert r["server_errors"] == sum(1 for _, s in rows if s is not None and s >= 500)
        lat = [v for v, _ in rows if v is not None]
        if not lat:
            assert r["p50_latency_ms"] is None
            continue
        assert r["max_latency_ms"] == max(lat)
        n = len(lat)
        for q, p in ((0.5, r["p50_latency_ms"]), (0.95, r["p95_latency_ms"])):
            assert p in lat
            assert sum(v < p for v in lat) / n - 1 / n <= q <= sum(v <= p for v in lat) / n + 1 / n
