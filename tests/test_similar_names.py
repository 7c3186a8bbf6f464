"""Records with typing errors against a comparison of all pairs."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import pytest

from conftest import data_dir
from scanflow.plans.similar_names import _keyed_by_name, similar_patient_names
from scanflow.sources.tables import SCHEMAS, read_tables


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _all_pairs(patients):
    rows = {(p[0], " ".join(p[2].split()).lower(), p[3].strftime("%Y%m%d")) for p in patients if p[2] is not None and p[3] is not None}
    least = defaultdict(lambda: 99)
    rows = sorted(rows)
    for n, (a, name, born) in enumerate(rows):
        for b, other, other_born in rows[n + 1:]:
            if a == b or abs(len(name) - len(other)) > 2:
                continue
            digits = sum(x != y for x, y in zip(born, other_born))
            if digits <= 2:
                least[a, b] = min(least[a, b], digits + _edits(name, other))
    return {pair: n for pair, n in least.items() if n in (1, 2)}


def _found(t):
    rows = [tuple(r) for r in similar_patient_names(t).collect()]
    assert len({r[:2] for r in rows}) == len(rows)
    return {r[:2]: r[2] for r in rows}


def _misspelt(rng, name, letters):
    """The name with one random character inserted, deleted or replaced."""
    at = rng.randrange(len(name) + 1)
    return name[:at] + rng.choice([*letters, ""]) + name[at + rng.randrange(2):]


def test_made_up_typing_errors(spark, tiny):
    """Invented names of every length from none to 14 characters, with up to three errors in name and birth date."""
    rng, letters, rows = random.Random(8), "abÉ ,", []
    for person in range(60):
        name = "".join(rng.choice(letters) for _ in range(person % 15))
        born = dt.date(rng.choice([1961, 1971, 2001]), rng.choice([1, 2, 11]), rng.choice([1, 2, 11, 12, 21]))
        for _ in range(10):
            variant, day = name, born
            for _ in range(rng.randrange(4)):
                if rng.random() < 0.6:
                    variant = _misspelt(rng, variant, letters)
                else:
                    day = day.replace(**rng.choice([{"day": rng.choice([1, 2, 11, 12, 22])}, {"year": rng.choice([1961, 1971, 2001])}]))
            rows.append((rng.randrange(500), None, rng.choice([variant, variant.upper(), f"  {variant} "]), day, None))
    rows += rows[::9] + [(600, None, None, dt.date(1961, 1, 1), None), (601, None, "ab", None, None)]
    want = _all_pairs(rows)
    assert len(want) > 500
    t = read_tables(spark, tiny)
    assert _found(t.with_table("patient", spark.createDataFrame(rows, SCHEMAS["patient"]))) == want
    assert _found(t.with_table("patient", t.patient.where("false"))) == {}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_sample_patients(spark, dataset):
    t = read_tables(spark, os.path.join(data_dir(), dataset))
    patients = [tuple(r) for r in t.patient.collect()]
    got = _found(t)
    if len(patients) < 2000:
        assert got == _all_pairs(patients)
    else:
        some = {p[0] for p in patients[:1500]}
        assert {pair: n for pair, n in got.items() if some.issuperset(pair)} == _all_pairs([p for p in patients if p[0] in some])


def test_namesakes_share_a_key_after_any_two_errors_in_the_birth_date(spark):
    """Made-up digits stand for birth dates, so that every pair of places can be wrong."""
    wrong = {"".join("9" if n in (a, b) else "1" for n in range(8)) for a in range(8) for b in range(8)}
    people = spark.createDataFrame([("ann", born, 37) for born in {"11111111", *wrong}], "name string, born string, namesakes long")
    keys = defaultdict(set)
    for row in _keyed_by_name(people).collect():
        keys[row["born"]].add(row["key"])
    assert all(keys["11111111"] & keys[born] for born in wrong)
    assert max(map(len, keys.values())) <= 10
