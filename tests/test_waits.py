"""Wait analyses against plain versions, on the sample tables and on small made-up series."""

from __future__ import annotations

import itertools
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from conftest import data_dir
from scanflow.plans import waits
from scanflow.sources.tables import read_tables


def _pairs(t):
    """Distinct exam rows with every distinct order row of the same order."""
    orders = defaultdict(list)
    for o in {tuple(r) for r in t.order.collect()}:
        orders[o[0]].append(o)
    return [(e, o) for e in {tuple(r) for r in t.exam.collect()} if e[1] is not None for o in orders[e[1]]]


def _minutes(start, end):
    return None if start is None or end is None else int((end - start).total_seconds() / 60)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(spark, request):
    return read_tables(spark, os.path.join(data_dir(), request.param))


def test_volume_cube(tables):
    want = defaultdict(lambda: [0, 0])
    for e, o in _pairs(tables):
        for level, kept in enumerate(itertools.product((True, False), repeat=3)):
            cell = want[level, *[v if keep else None for v, keep in zip((e[3], o[4], e[2]), kept)]]
            cell[0] += 1
            cell[1] += e[5] is not None
    assert {tuple(r)[:4]: list(r)[4:] for r in waits.volume_cube(tables).collect()} == dict(want)


def test_wait_survival_curve(tables):
    exams = defaultdict(list)
    rows = [tuple(r) for r in tables.exam.collect()]
    for e in rows:
        exams[e[1]].append(e)
    last = max(m for e in rows for m in e[4:6] if m is not None)
    left = defaultdict(list)
    for order_id, _, _, at, priority in {(o[0], 0, 0, o[3], o[4]) for o in map(tuple, tables.order.collect()) if o[3] is not None}:
        mine = exams[order_id] if order_id is not None else []
        ends = [e[5] for e in mine if e[5] is not None and e[5] >= at]
        starts = [e[4] for e in mine if e[4] is not None and e[4] >= at]
        left[priority].append((_minutes(at, min(ends) if ends else max(starts) if starts else max(last, at)), bool(ends)))
    want = {}
    for priority, found in left.items():
        share, finished = 1.0, Counter(minutes for minutes, done in found if done)
        lengths = np.sort([minutes for minutes, _ in found])
        for minutes in sorted(finished):
            at_risk = len(lengths) - int(np.searchsorted(lengths, minutes))
            share *= 1 - finished[minutes] / at_risk
            want[priority, minutes] = (at_risk, finished[minutes], pytest.approx(share, abs=1e-9))
    assert {tuple(r)[:2]: tuple(r)[2:] for r in waits.wait_survival_curve(tables).collect()} == want


def test_case_mix_and_confidence_intervals(tables):
    departments, alike = defaultdict(list), defaultdict(list)
    for e, o in _pairs(tables):
        minutes = _minutes(o[3], e[5])
        if minutes is not None:
            departments[e[3]].append((minutes, (o[4], o[2])))
            alike[o[4], o[2]].append(minutes)
    mixes = {r["department_id"]: tuple(r)[1:] for r in waits.case_mix_turnaround(tables).collect()}
    bounds = {r["department_id"]: r for r in waits.wait_confidence_intervals(tables).collect()}
    assert set(mixes) == set(bounds) == set(departments)
    rng = np.random.default_rng(0)
    for department, found in departments.items():
        minutes = np.array([m for m, _ in found])
        expected = np.mean([np.mean(alike[key]) for _, key in found])
        assert mixes[department] == (len(found), pytest.approx(minutes.mean()), pytest.approx(expected),
                                     pytest.approx(minutes.mean() / expected))
        r = bounds[department]
        assert r["finished"] == len(found) and r["avg_to_end"] == pytest.approx(minutes.mean()) and r["low"] <= r["high"]
        if len(found) >= 100:
            means = np.array([rng.choice(minutes, len(minutes)).mean() for _ in range(4000)])
            assert (means < r["low"]).mean() <= 0.04 and (means <= r["low"]).mean() >= 0.01
            assert (means > r["high"]).mean() <= 0.04 and (means >= r["high"]).mean() >= 0.01


def _cost(values, starts):
    runs = [values[a:b] for a, b in zip(starts, [*starts[1:], len(values)])]
    return sum(abs(v - sorted(run)[(len(run) + 1) // 2 - 1]) for run in runs for v in run)


@pytest.mark.parametrize("seed", range(8))
def test_lasting_runs_are_the_cheapest_division(monkeypatch, seed):
    monkeypatch.setattr(waits, "LEAST_DAYS", 3)
    monkeypatch.setattr(waits, "CHANGE_PRICE", 2)
    rng = np.random.default_rng(seed)
    values = (rng.integers(0, 4, 14) + 10 * (np.arange(14) > rng.integers(3, 11))).tolist()
    steps = sorted(abs(b - a) for a, b in zip(values, values[1:]))
    price = 2 * max(1, steps[(len(steps) + 1) // 2 - 1])
    divisions = [[0, *cuts] for n in range(4) for cuts in itertools.combinations(range(3, 12), n)
                 if all(b - a >= 3 for a, b in zip([0, *cuts], cuts))]
    assert waits.lasting_runs(values) == min(divisions, key=lambda d: (_cost(values, d) + price * (len(d) - 1), len(d), d))
    assert waits.lasting_runs(values[:5]) == [0]


def test_change_points_join_up(tables):
    runs = defaultdict(list)
    for r in waits.turnaround_change_points(tables).collect():
        runs[r["department_id"]].append(r)
    days = defaultdict(lambda: defaultdict(list))
    for e, o in _pairs(tables):
        if _minutes(o[3], e[5]) is not None:
            days[e[3]][e[5].date()].append(_minutes(o[3], e[5]))
    assert set(runs) == set(days)
    for department, found in runs.items():
        medians = [sorted(m)[(len(m) + 1) // 2 - 1] for _, m in sorted(days[department].items())]
        starts = waits.lasting_runs(medians)
        found.sort(key=lambda r: r["first_date"])
        assert [r["days"] for r in found] == [b - a for a, b in zip(starts, [*starts[1:], len(medians)])]
        assert found[0]["change"] is None and found[-1]["last_date"] == max(days[department])
        assert all(b["change"] == b["median_to_end"] - a["median_to_end"] for a, b in zip(found, found[1:]))
