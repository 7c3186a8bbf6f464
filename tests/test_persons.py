"""Distinct patients of any period, from summaries of single days."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from conftest import data_dir
from scanflow.plans import persons
from scanflow.sources.tables import read_tables


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_patients_of_every_period(spark, tmp_path, dataset):
    t, store = read_tables(spark, os.path.join(data_dir(), dataset)), str(tmp_path / "days")
    summaries = persons.store_daily_patients(t, store)
    orders = [(o["order_time"].date(), o["pat_id"]) for o in t.order.collect() if o["order_time"]]
    months = sorted({day.replace(day=1) for day, _ in orders})
    rows = {(r["from_month"], r["to_month"]): r for r in persons.patients_by_period(summaries).collect()}
    assert set(rows) == {(a, b) for a in months for b in months if a <= b}
    for (first, last), r in rows.items():
        held = [patient for day, patient in orders if first <= day.replace(day=1) <= last]
        exact = len(set(held) - {None})
        assert r["orders"] == len(held) and abs(r["patients"] - exact) <= max(2, 0.05 * exact)
    week = persons.patients_between(summaries, "2025-03-28", "2025-04-03").first()
    held = [patient for day, patient in orders if dt.date(2025, 3, 28) <= day <= dt.date(2025, 4, 3)]
    assert week["orders"] == len(held) and abs(week["patients"] - len(set(held) - {None})) <= max(2, 0.05 * len(held))
    # Nothing is written again until orders change, and then only their own day is.
    files = lambda: {p for p in (tmp_path / "days").rglob("*.parquet")}
    before = files()
    persons.store_daily_patients(t, store)
    assert files() == before
    new = t.order.where("order_time is not null").orderBy("order_time", "order_id").limit(1)
    persons.store_daily_patients(t.with_table("imaging_order", t.order.unionByName(new)), store)
    assert {p.parent.name for p in files() ^ before} == {f"day={min(day for day, _ in orders)}"}
