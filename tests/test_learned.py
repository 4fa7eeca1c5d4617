"""Learned and iterative queries meet their quality bounds on held-out 2019 rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from sirenworks.plans import calls as C
from sirenworks.sources.tables import read_calls


@pytest.fixture(scope="module")
def calls(spark, sf001):
    return read_calls(spark, sf001)


@pytest.fixture(scope="module")
def frame(calls):
    t = calls.toPandas()
    ok = t.call_date.str.match(r"^\d{4}-\d{2}-\d{2}$", na=False)
    t["day"] = pd.to_datetime(t.call_date.where(ok), format="%Y-%m-%d", errors="coerce")
    return t


def _split(t):
    return t[t.day < "2019-01-01"], t[t.day.dt.year == 2019]


def test_incident_groups_match_union_find(calls):
    got = {r[0]: (r[1], r[2]) for r in C.incident_call_groups(calls).collect()}
    pairs = calls.select("call_number", "incident_number").toPandas()
    parent: dict[int, int] = {}

    def find(a):
        while parent.setdefault(a, a) != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    first: dict[int, int] = {}
    for cn, inc in zip(pairs.call_number, pairs.incident_number):
        find(int(cn))
        if pd.isna(inc):
            continue
        if int(inc) in first:
            a, b = find(int(cn)), find(first[int(inc)])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first[int(inc)] = int(cn)
    groups: dict[int, list[int]] = {}
    for cn in parent:
        groups.setdefault(find(cn), []).append(cn)
    expected = {m: (min(g), len(g)) for g in groups.values() for m in g}
    assert got == expected
