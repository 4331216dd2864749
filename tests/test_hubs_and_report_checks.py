"""Hub and authority scores and report checks against plain Python."""

import math
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from linkrank.operators.hubs import hub_authority_scores
from linkrank.operators.report_checks import report_vs_ranks

LINKS = "edition string, source string, target string"


def plain_scores(edges, passes=10):
    """{page: (hub, authority)} of one edition, in exact integers until the final scaling."""
    pages = {p for e in edges for p in e}
    hub = dict.fromkeys(pages, 1)
    for _ in range(passes):
        authority = dict.fromkeys(pages, 0)
        for s, t in edges:
            authority[t] += hub[s]
        hub = dict.fromkeys(pages, 0)
        for s, t in edges:
            hub[s] += authority[t]

    def scaled(x):
        most = max(x.values())
        length = math.sqrt(sum((v / most) ** 2 for v in x.values()))
        return {p: v / most / length for p, v in x.items()}

    hub, authority = scaled(hub), scaled(authority)
    return {p: (hub[p], authority[p]) for p in pages}


def check_scores(rows, editions):
    rows = rows.collect()
    assert len(rows) == sum(len({p for e in edges for p in e}) for edges in editions.values())
    for edition, edges in editions.items():
        expected = plain_scores(edges)
        for r in rows:
            if r.edition == edition:
                assert (r.hub, r.authority) == pytest.approx(expected[r.page], rel=1e-9, abs=1e-12)


def test_scores_of_editions_of_very_different_size(spark):
    hub = [("hub", f"leaf{i}") for i in range(600)] + [(f"leaf{i}", "top") for i in range(600)] * 3
    editions = {"a": hub, "b": [("x", "y"), ("y", "y")], "c": [("hub", "x")]}
    rows = [(e, s, t) for e, edges in editions.items() for s, t in edges] + [("a", None, "x"), (None, "x", "y")]
    table = spark.createDataFrame(rows, LINKS).repartition(4)
    check_scores(hub_authority_scores(table), editions)
    assert hub_authority_scores(table.limit(0)).count() == 0
    with pytest.raises(ValueError):
        hub_authority_scores(table, passes=0)


def plain_ranks(edges, variant):
    out = Counter(s for s, _ in edges)
    ranks = dict.fromkeys({p for e in edges for p in e}, 1.0)
    entered = {t for _, t in edges}
    for _ in range(10 if variant == "RDD" else 1):
        inflow = defaultdict(float)
        for s, t in edges:
            inflow[t] += ranks[s] / out[s]
        ranks = {p: 0.15 + 0.85 * (inflow[p] if p in entered else variant == "RDD") for p in ranks}
    return ranks


def plain_verdict(report, edges, variant):
    lines = (report or "").replace("\r\n", "\n").split("\n")
    m = re.fullmatch("Link with the highest PageRank: (.*), PageRank: (.*)", lines[1]) if len(lines) > 1 else None
    if not m or not edges:
        return None, None
    ranks = plain_ranks(edges, variant)
    page, top = re.sub("^<(.*)>$", r"\1", m[1]), max(ranks.values())
    return math.isclose(ranks.get(page, -1), top, rel_tol=1e-9), math.isclose(float(m[2]), top, rel_tol=1e-9)


def test_reports_with_ties_wrong_claims_and_no_links(spark):
    """The reports are made up for this test."""
    def report(page, rank, end="\n"):
        return f"Temps d'exécution : 1.0 secondes{end}Link with the highest PageRank: {page}, PageRank: {rank}{end}"

    links = [(1, "a", "b"), (1, "b", "a"), (2, "x, PageRank: 3", "y")]
    runs = [
        (1, 1, "SQL", report("<a>", 1.0)),
        (2, 1, "SQL", report("b", "1.0000000001", "\r\n")),
        (3, 1, "RDD", report("c", 1.0)),
        (4, 1, "RDD", report("a", 1.1)),
        (5, 2, "SQL", report("y", 1.0)),
        (6, 2, "RDD", report("x, PageRank: 3", 1.0)),
        (7, 9, "SQL", report("a", 1.0)),
        (8, 1, "SQL", None),
        (9, 1, "SQL", "Temps d'exécution : 1.0 secondes\n"),
        (10, 1, "SQL", report("a", "high")),
    ]
    found = report_vs_ranks(
        spark.createDataFrame(runs, "run_id long, dump_id long, variant string, report string"),
        spark.createDataFrame(links, "dump_id long, source string, target string"),
    )
    assert {r.run_id: (r.page_agrees, r.rank_agrees) for r in found.collect()} == {
        1: (True, True),
        2: (True, True),
        3: (False, True),
        4: (True, False),
        5: (True, True),
        6: (True, True),
        7: (None, None),
        8: (None, None),
        9: (None, None),
        10: (None, None),
    }
