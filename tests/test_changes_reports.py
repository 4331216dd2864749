"""Change feed cleaning and merging; run report parsing and summaries."""

import datetime as dt

import pytest
from linkrank.operators.reports import benchmark_rank_agreement, benchmark_summary, parse_run_reports

T0 = dt.datetime(2026, 3, 1, 10, 0, 0)

CHANGE_SCHEMA = "change_id long, op string, source string, target string, changed_at timestamp, received_at timestamp"


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


@pytest.fixture()
def changes(spark):
    rows = [
        (1, "add", "a", "b", at(0), at(1)),
        (1, "add", "a", "b", at(0), at(1)),  # redelivered copy
        (2, " REMOVE ", "a", "b", at(5), at(6)),
        (3, "Add", "a", "b", at(5), at(200)),  # same time, larger id wins; arrives late
        (4, "remove", "a", "c", at(1), at(2)),
        (5, None, "a", "d", at(1), at(2)),
        (6, "add", None, "d", at(1), at(2)),
        (7, "add", "x", None, at(1), at(2)),
        (8, "rename", "a", "e", at(1), at(2)),
        (9, "add", "n", "m", at(70), at(3000)),
    ]
    return spark.createDataFrame(rows, CHANGE_SCHEMA)


REPORT_SCHEMA = "report_id long, variant string, cluster string, report string"


@pytest.fixture()
def reports(spark):
    # Report texts made up for the tests.
    rows = [
        (1, "SQL", "single", "Temps d'exécution : 100.0 secondes\nLink with the highest PageRank: <http://x/A>, PageRank: 19.5\n"),
        (2, "SQL", "dual", "Temps d'exécution : 50.0 secondes\r\nLink with the highest PageRank: <http://x/A>, PageRank: 19.25\r\n"),
        (3, "RDD", "quad", "Temps d'exécution : 20.0 secondes\n"),
        (4, "RDD", "single", None),
        (5, "RDD", "dual", "Temps d'exécution : 80 secondes\nLink with the highest PageRank: http://x/A, PageRank: 3, PageRank: 86.5\n"),
        (6, "SQL", "single", "Temps d'exécution : 300.0 secondes\nLink with the highest PageRank: <http://x/A>, PageRank: 20.0\n"),
    ]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def test_parse_reports(reports):
    got = {r["report_id"]: tuple(r)[3:] for r in parse_run_reports(reports).collect()}
    assert got[1] == (100.0, "http://x/A", 19.5, True)
    assert got[2] == (50.0, "http://x/A", 19.25, True)
    assert got[3] == (20.0, None, None, False)
    assert got[4] == (None, None, None, False)
    assert got[5] == (80.0, "http://x/A, PageRank: 3", 86.5, True)


def test_benchmark_summary(reports):
    got = {(r["variant"], r["cluster"]): r for r in benchmark_summary(reports).collect()}
    assert got[("SQL", "single")]["runs"] == 2
    assert got[("SQL", "single")]["mean_seconds"] == pytest.approx(200.0)
    assert got[("SQL", "single")]["speedup"] == pytest.approx(1.0)
    assert got[("SQL", "dual")]["speedup"] == pytest.approx(4.0)
    assert got[("RDD", "quad")]["speedup"] is None
    assert ("RDD", "single") not in got


def test_rank_agreement(reports):
    got = {r["variant"]: r for r in benchmark_rank_agreement(reports).collect()}
    assert got["SQL"]["runs"] == 3 and got["SQL"]["top_pages"] == 1
    assert got["SQL"]["relative_spread"] == pytest.approx((20.0 - 19.25) / 20.0)
    assert got["RDD"]["runs"] == 1
