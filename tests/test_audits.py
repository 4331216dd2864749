"""Edition checks, category leaders and convergence gaps against values worked out in plain Python."""

import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from linkrank.plans import graph

LINK = re.compile(r"<([^<> ]+)> <[^<> ]+> <([^<> ]+)> \.")


def _ranks(edges, passes, damping=0.85):
    out = Counter(s for s, _ in edges)
    ranks = dict.fromkeys({p for e in edges for p in e}, 1.0)
    for _ in range(passes):
        inflow = defaultdict(float)
        for s, t in edges:
            inflow[t] += ranks[s] / out[s]
        ranks = {p: 1 - damping + damping * inflow[p] for p in ranks}
    return ranks


def _edition(page):
    host = re.match(r".*?://([^/]*)", page, re.S)
    name = host and re.fullmatch(r"(?:([^.]+)\.)?kb\.example\.org", host[1])
    return name and (name[1] or "en")


def _edges(folder, *tables):
    found = []
    for table in tables:
        for line in pq.read_table(f"{folder}/{table}.parquet", columns=["line"])["line"].to_pylist():
            if m := LINK.fullmatch(line):
                found.append(m.groups())
    return found


def test_cross_links_of_tables(spark, data_root):
    folder = f"{data_root}/sf0.001"
    pairs = Counter(_edges(folder, "link_lines", "trial_lines"))
    expected = {
        (s, t, _edition(s), _edition(t), n) for (s, t), n in pairs.items() if _edition(s) and _edition(t) and _edition(s) != _edition(t)
    }
    assert expected
    assert {tuple(r) for r in graph.links_between_editions(spark, folder).collect()} == expected


def test_category_leaders_of_tables(spark, data_root):
    folder = f"{data_root}/sf0.001"
    edges = _edges(folder, "link_lines")
    ranks, members = _ranks(edges, 10), defaultdict(set)
    for s, t in edges:
        if s != t and t.partition("/resource/")[2].startswith("Category:"):
            members[t].add(s)
    found = {r["category"]: r for r in graph.leaders_of_categories(spark, folder).collect()}
    assert found.keys() == members.keys()
    for category, pages in members.items():
        top = max(ranks[p] for p in pages)
        leader = min(p for p in pages if ranks[p] >= top * (1 - 1e-9))
        row = found[category]
        assert (row["members"], row["leader"]) == (len(pages), leader)
        assert row["member_rank"] == pytest.approx(sum(ranks[p] for p in pages), rel=1e-9)
        assert row["leader_rank"] == pytest.approx(ranks[leader], rel=1e-9)
