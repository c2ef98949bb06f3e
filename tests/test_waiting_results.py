"""The list of waiting results, with tables arriving in different orders and in parts."""

import pytest

from conftest import duck, rows_equal
from paddock.streaming.waiting_results import RESULTS_FEED_PENDING_REPORT_SQL, TABLES, results_feed_pending_report, stream_waiting_results


@pytest.mark.parametrize("order", [list(TABLES), list(reversed(TABLES)),
                                   ["lap_times", "results", "drivers", "result_deliveries", "constructors", "races"]])
def test_any_order_of_arrival_gives_the_same_list(spark, odd, workspace, order):
    seen = []
    for i, table in enumerate(order):
        rows = spark.read.parquet(f"{odd}/{table}.parquet")
        # The first table arrives in two parts, the second part at the end.
        parts = rows.randomSplit([0.5, 0.5], 1) if i == 0 else [rows]
        parts[0].coalesce(1).write.parquet(f"{workspace}/in/{table}.parquet")
        if i == 0:
            rest = table, parts[1]
        if i % 2:
            seen.append(stream_waiting_results(spark, f"{workspace}/in", f"{workspace}/out").count())
    rest[1].coalesce(1).write.mode("append").parquet(f"{workspace}/in/{rest[0]}.parquet")
    got = stream_waiting_results(spark, f"{workspace}/in", f"{workspace}/out")
    rel = duck(odd).sql(RESULTS_FEED_PENDING_REPORT_SQL)
    rows_equal(got, rel.fetchall(), rel.columns)
    assert max(seen) >= got.count() > 0


def test_whole_archive(spark, sf001, workspace):
    rel = duck(sf001).sql(RESULTS_FEED_PENDING_REPORT_SQL)
    want = rel.fetchall()
    for _ in range(2):
        rows_equal(results_feed_pending_report(spark, sf001, workspace), want, rel.columns)
