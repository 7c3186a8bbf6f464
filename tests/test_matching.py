"""Orders matched to exams, and procedures ordered together, against plain versions."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random
from collections import Counter, defaultdict

import pytest

from conftest import data_dir
from scanflow.plans import matching
from scanflow.sources.tables import SCHEMAS, read_tables


def _earliest(rows, key, at, proc):
    first = {}
    for r in rows:
        both = None if r[at] is None or r[proc] is None else (r[at], r[proc])
        old = first.get(r[key])
        first[r[key]] = min(old, both) if old and both else old or both
    return first


def _plain_matches(orders, exams):
    known = {o[0] for o in orders}
    placed = {e[0] for e in exams if e[1] in known}
    orphans = _earliest([e for e in exams if e[0] not in placed], 0, 4, 2)
    examined = {e[1] for e in exams}
    free = defaultdict(dict)
    for order_id, first in _earliest([o for o in orders if o[0] not in examined], 0, 3, 2).items():
        if first:
            free[first[1]][order_id] = first[0]
    want = {exam_id: (None, None) for exam_id in orphans}
    for (start, proc), exam_id in sorted((first, exam_id) for exam_id, first in orphans.items() if first):
        ready = [(at, -order_id) for order_id, at in free[proc].items() if dt.timedelta(0) <= start - at <= dt.timedelta(hours=24)]
        # Of one start, exams go by id whatever their procedure; procedures don't compete.
        if ready:
            at, order_id = max(ready)
            del free[proc][-order_id]
            want[exam_id] = (-order_id, int((start - at).total_seconds() // 60))
    return want


def _matches(t):
    got = [tuple(r) for r in matching.match_orphan_exams(t).collect()]
    assert len({r[0] for r in got}) == len(got)
    given = [r[1] for r in got if r[1] is not None]
    assert len(set(given)) == len(given)
    return {r[0]: r[1:] for r in got}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_orphans_of_sample_tables(spark, dataset):
    t = read_tables(spark, os.path.join(data_dir(), dataset))
    want = _plain_matches([tuple(r) for r in t.order.collect()], [tuple(r) for r in t.exam.collect()])
    assert want and _matches(t) == want


def test_orphans_that_compete_for_orders(spark, tiny):
    """Made-up orders and exams, dense enough that exams compete, tie and find only orders that are too old."""
    rng, day = random.Random(5), dt.datetime(2025, 3, 1)
    at = lambda: day + dt.timedelta(hours=rng.randrange(0, 24 * 12, 3))
    orders = [(i, 1, rng.choice([7, 7, 7, 8, None]), rng.choice([at(), at(), at(), None]), "STAT") for i in range(300)]
    exams = [(i, rng.choice([None, 5000 + i, i % 40]), rng.choice([7, 7, 8, None]), 1, rng.choice([at(), at(), at(), None]), None, None)
             for i in range(400)]
    exams += exams[::7] + [(e[0], None, 7, 1, at(), None, None) for e in exams[::9]]
    t = (read_tables(spark, tiny).with_table("imaging_order", spark.createDataFrame(orders, SCHEMAS["imaging_order"]))
         .with_table("imaging_exam", spark.createDataFrame(exams, SCHEMAS["imaging_exam"])))
    want = _plain_matches(orders, exams)
    assert len([1 for order_id, _ in want.values() if order_id is not None]) > 100
    assert _matches(t) == want


def _plain_sets(orders, percent=1):
    baskets = defaultdict(set)
    for _, patient, proc, *_ in orders:
        if patient is not None and proc is not None:
            baskets[patient].add(proc)
    counts, level = {}, [()]
    held = Counter(proc for basket in baskets.values() for proc in basket)
    while level:
        longer = {s + (proc,) for s in level for proc in held if not s or proc > s[-1]}
        found = {s: sum(basket.issuperset(s) for basket in baskets.values()) for s in longer}
        level = [s for s, n in found.items() if n and 100 * n >= percent * len(baskets)]
        counts.update({s: found[s] for s in level})
    want = {}
    for s, n in counts.items():
        if len(s) > 1:
            expected = 1.0
            for proc in s:
                expected *= held[proc] / len(baskets)
            want[",".join(map(str, s))] = (len(s), n, pytest.approx(n / len(baskets) / expected))
    return want


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_procedures_of_sample_tables(spark, dataset):
    t = read_tables(spark, os.path.join(data_dir(), dataset))
    got = {r[0]: tuple(r)[1:] for r in matching.procedures_ordered_together(t).collect()}
    assert got == _plain_sets([tuple(r) for r in t.order.collect()])


def test_exactly_the_least_share_is_enough(spark, tiny):
    """Seven of 700 patients share two procedures, six share two others; without orders there are no sets."""
    orders = [(p, p, 1, None, None) for p in range(700)] + [(p, p, 2, None, None) for p in range(7)]
    orders += [(p, p, 3, None, None) for p in range(100, 106)]
    table = spark.createDataFrame(orders, SCHEMAS["imaging_order"])
    t = read_tables(spark, tiny)
    sets = lambda rows: [tuple(r) for r in matching.procedures_ordered_together(t.with_table("imaging_order", rows)).collect()]
    assert sets(table.union(table)) == [("1,2", 2, 7, 1.0)]
    assert sets(table.where("false")) == []
