"""Duplicate-patient clusters equal a brute-force union-find over the same rows."""

from __future__ import annotations

import os
import re

import pandas as pd
import pytest

from conftest import data_dir
from scanflow.plans.patients import duplicate_patient_clusters
from scanflow.sources.tables import ImagingTables, read_tables


def brute_force(patients: pd.DataFrame) -> set[tuple]:
    parent: dict[int, int] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    groups: dict[object, list[int]] = {}
    for row in patients.itertuples(index=False):
        if row.pat_mrn_id is not None and not pd.isna(row.pat_mrn_id):
            groups.setdefault(("mrn", row.pat_mrn_id), []).append(row.pat_id)
        if row.pat_name is not None and not pd.isna(row.pat_name) and not pd.isna(row.dob):
            name = re.sub(r"\s+", " ", re.sub(r"^\s+|\s+$", "", row.pat_name)).lower()
            groups.setdefault(("name", str(row.dob), name), []).append(row.pat_id)
    for ids in groups.values():
        for other in ids[1:]:
            union(ids[0], other)
    members: dict[int, set[int]] = {}
    for node in list(parent):
        members.setdefault(find(node), set()).add(node)
    out = set()
    for root, nodes in members.items():
        if len(nodes) >= 2:
            for n in nodes:
                out.add((n, min(nodes), len(nodes)))
    return out


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_clusters_match_union_find(spark, dataset):
    t = read_tables(spark, os.path.join(data_dir(), dataset))
    got = {tuple(r) for r in duplicate_patient_clusters(t).collect()}
    want = brute_force(t.patient.toPandas())
    assert got == want


def test_chain_links_transitively(spark):
    # Made-up patients: 1-2 share a record number, 2-3 share name and birth date.
    rows = [(1, "MRN1", "DOE, Jane", "1980-01-01", "F"),
            (2, "MRN1", "ROE, Ann", "1990-05-05", "F"),
            (3, "MRN9", "  roe,   ann ", "1990-05-05", "F"),
            (4, None, "ROE, Ann", None, "F"),
            (5, "MRN5", None, "1990-05-05", "M")]
    df = spark.createDataFrame(rows, "pat_id bigint, pat_mrn_id string, pat_name string, dob string, sex string") \
        .selectExpr("pat_id", "pat_mrn_id", "pat_name", "cast(dob as date) as dob", "sex")
    t = ImagingTables(spark, frames={"patient": df})
    got = sorted(tuple(r) for r in duplicate_patient_clusters(t).collect())
    assert got == [(1, 1, 3), (2, 1, 3), (3, 1, 3)]
