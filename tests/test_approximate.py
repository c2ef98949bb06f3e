"""The approximate queries stay within their stated error bounds."""

from conftest import duck
from paddock.functions.parse import sql_int32
from paddock.plans import features


def test_vocabulary_size_within_five_percent(spark, sf001, workspace):
    est = {(r.era, r.family): (r.rows, r.levels)
           for r in features.vocabulary_size_estimate(spark, sf001, workspace).collect()}
    exact = {(r.era, r.family): r for r in features.category_vocabulary(spark, sf001, workspace)
             .groupBy("era", "family").count().collect()}
    rows = {r.era: r.rows for r in features.era_shape_diff(spark, sf001, workspace).collect()}
    assert est.keys() == exact.keys()
    for k, (n_rows, levels) in est.items():
        assert n_rows == rows[k[0]]
        assert abs(levels - exact[k]["count"]) <= 0.05 * exact[k]["count"]


def test_lap_quantiles_within_one_percent_rank(spark, sf001):
    got = features.lap_time_quantiles_approx(spark, sf001).collect()
    con = duck(sf001)
    laps = con.sql(f"""
        SELECT r.circuitId, {sql_int32('l.milliseconds')} AS ms
        FROM lap_times l JOIN races r ON r.raceId = l.raceId
        WHERE {sql_int32('l.milliseconds')} IS NOT NULL""").fetchall()
    by_circuit = {}
    for c, ms in laps:
        by_circuit.setdefault(c, []).append(ms)
    assert {r.circuitId for r in got} == set(by_circuit)
    for r in got:
        values = sorted(by_circuit[r.circuitId])
        n = len(values)
        assert r.laps == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            below = sum(1 for x in values if x < v)
            at_or_below = sum(1 for x in values if x <= v)
            target = q * n
            assert below - 0.01 * n <= target <= at_or_below + 0.01 * n


def test_median_lap_time_rank_and_slow_laps(spark, odd):
    got = {(r.raceId, r.driverId): r for r in features.median_lap_time(spark, odd).collect()}
    rows = duck(odd).sql(f"SELECT raceId, driverId, {sql_int32('milliseconds')} AS ms FROM lap_times").fetchall()
    pairs = {}
    for race, driver, ms in rows:
        pairs.setdefault((race, driver), []).append(ms)
    assert got.keys() == pairs.keys()
    for key, values in pairs.items():
        r = got[key]
        valid = sorted(v for v in values if v is not None)
        assert r.lap_rows == len(values) and r.valid_laps == len(valid)
        if not valid:
            assert r.median_laptime is None and r.slow_laps == 0
            continue
        n = len(valid)
        below = sum(1 for v in valid if v < r.median_laptime)
        at_or_below = sum(1 for v in valid if v <= r.median_laptime)
        assert below - 0.01 * n <= 0.5 * n <= at_or_below + 0.01 * n
        assert r.slow_laps == sum(1 for v in valid if v > 2 * r.median_laptime)
