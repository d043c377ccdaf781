import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from matspark.operators import geometry
from matspark.plans.store import joined_in_place
from tests.geometry_cases import (
    ELEMENTS, ELEMENTS_SCHEMA, KNOWN_CN, KNOWN_VOLUME, SYSTEMS_SCHEMA, brute_edges, hex_cell, known_rows, random_rows, row,
)


@pytest.fixture(scope="module")
def elements(spark):
    return spark.createDataFrame(ELEMENTS, ELEMENTS_SCHEMA)


def _structures(spark, rows, elements):
    st, bad = geometry.decode_structures(spark.createDataFrame(rows, SYSTEMS_SCHEMA), elements)
    return st, bad


def test_known_coordination(spark, elements):
    st, _ = _structures(spark, known_rows(), elements)
    edges, skipped = geometry.periodic_neighbors(st, elements)
    atoms = geometry.explode_atoms(st, elements)
    cn = geometry.coordination_numbers(atoms, edges, skipped).orderBy("id", "atom_idx").collect()
    got = {}
    for r in cn:
        got.setdefault(r["id"], []).append(r["cn"])
    assert got == KNOWN_CN
    d = {r["id"]: r for r in geometry.structural_descriptors(st, edges, skipped).collect()}
    for k, v in KNOWN_VOLUME.items():
        assert abs(d[k]["volume"] - v) < 1e-5
    assert abs(d[1]["gamma"] - 120.0) < 1e-9 and d[2]["cn_mean"] == 6.0 and d[4]["cn_mean"] == 0.0


@pytest.mark.parametrize("seed", [1, 3])
def test_neighbors_match_brute_force(spark, elements, seed):
    rows = random_rows(seed=seed)
    st, _ = _structures(spark, rows, elements)
    edges, skipped = geometry.periodic_neighbors(st, elements)
    assert skipped.count() == 0
    got = {(r["id"], r["i"], r["j"], r["n1"], r["n2"], r["n3"]) for r in edges.collect()}
    assert got == brute_edges(rows)


def test_edges_are_symmetric(spark, elements):
    st, _ = _structures(spark, random_rows(seed=2), elements)
    edges, _ = geometry.periodic_neighbors(st, elements)
    e = {(r["id"], r["i"], r["j"], r["n1"], r["n2"], r["n3"]) for r in edges.collect()}
    assert all((i, b, a, -x, -y, -z) in e for (i, a, b, x, y, z) in e)


def test_rotation_translation_and_supercell_invariance(spark, elements):
    a = 3.18
    base = [[0, 0, 10], [0, a / math.sqrt(3), 11.56], [0, a / math.sqrt(3), 8.44]]
    cell = np.array(hex_cell(a))
    th = 0.7
    rot = np.array([[math.cos(th), -math.sin(th), 0], [math.sin(th), math.cos(th), 0], [0, 0, 1]])
    moved = (np.array(base) @ rot.T + [1.3, -2.2, 0.4]).tolist()
    sup_cell = cell.copy()
    sup_cell[0] *= 2
    sup_pos = base + [list(np.array(p) + cell[0]) for p in base]
    rows = [
        row(1, cell.tolist(), [42, 16, 16], base),
        row(2, (cell @ rot.T).tolist(), [42, 16, 16], moved),
        row(3, sup_cell.tolist(), [42, 16, 16, 42, 16, 16], sup_pos),
    ]
    st, _ = _structures(spark, rows, elements)
    edges, skipped = geometry.periodic_neighbors(st, elements)
    d = {r["id"]: r for r in geometry.structural_descriptors(st, edges, skipped).collect()}
    for k in ("a", "b", "c", "alpha", "beta", "gamma", "volume", "density_amu_per_A3", "cn_mean"):
        assert abs(d[1][k] - d[2][k]) < 1e-9
    assert abs(d[1]["density_amu_per_A3"] - d[3]["density_amu_per_A3"]) < 1e-12
    assert d[1]["cn_mean"] == d[3]["cn_mean"]


def test_malformed_blobs_are_quarantined(spark, elements):
    good = row(1, [[2, 0, 0], [0, 2, 0], [0, 0, 20]], [6], [[0, 0, 10]])
    short = list(row(2, [[2, 0, 0], [0, 2, 0], [0, 0, 20]], [6, 6], [[0, 0, 10], [1, 1, 10]]))
    short[2] = short[2][:-8]
    bad_cell = list(row(3, [[2, 0, 0], [0, 2, 0], [0, 0, 20]], [6], [[0, 0, 10]]))
    bad_cell[3] = bad_cell[3][:64]
    st, bad = _structures(spark, [good, tuple(short), tuple(bad_cell)], elements)
    assert [r["id"] for r in st.collect()] == [1]
    assert {r["id"]: r["reason"] for r in bad.collect()} == {2: "positions_length", 3: "cell_length"}


def test_masses_and_missing_elements(spark, elements):
    rows = [
        row(1, [[2, 0, 0], [0, 2, 0], [0, 0, 20]], [6, 8], [[0, 0, 10], [1, 1, 10]]),
        row(2, [[2, 0, 0], [0, 2, 0], [0, 0, 20]], [6, 8], [[0, 0, 10], [1, 1, 10]], masses=[13.0, 17.0]),
        row(3, [[2, 0, 0], [0, 2, 0], [0, 0, 20]], [0, 8], [[0, 0, 10], [1, 1, 10]]),
    ]
    st, _ = _structures(spark, rows, elements)
    m = {r["id"]: r["total_mass"] for r in geometry.mass_and_count(st).collect()}
    assert abs(m[1] - 28.01) < 1e-9 and m[2] == 30.0 and m[3] is None
    edges, skipped = geometry.periodic_neighbors(st, elements)
    assert {r["id"]: r["reason"] for r in skipped.collect()} == {3: "missing_radius"}
    cn = geometry.coordination_numbers(geometry.explode_atoms(st, elements), edges, skipped)
    assert all(r["cn"] is None for r in cn.where("id = 3").collect())


def test_lattice_degenerate_cell(spark):
    df = spark.createDataFrame(
        [row(1, [[2, 0, 0], [0, 2, 0], [0, 0, 0]], [6], [[0, 0, 10]])], SYSTEMS_SCHEMA
    )
    r = geometry.lattice_geometry(df).collect()[0]
    assert r["volume"] == 0.0 and r["alpha"] is None and r["beta"] is None and r["gamma"] == 90.0


def test_atoms_stay_with_their_structure(spark, elements, monkeypatch):
    """Atoms are repeated for every bin they probe, so moving them again is far dearer than moving structures."""
    monkeypatch.setattr(geometry, "TASK_STRUCTURES", 2)
    st, _ = _structures(spark, random_rows(seed=1), elements)
    edges, _ = geometry.periodic_neighbors(st, elements)
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        with joined_in_place(spark):
            plan = edges._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)
    moved = [line for line in plan.splitlines() if "hashpartitioning" in line]
    assert moved and not [line for line in moved if "e1#" in line]
