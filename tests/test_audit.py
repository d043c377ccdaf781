import math

import numpy as np
from pyspark.sql import functions as F

from matspark.operators import geometry
from matspark.plans.versions import latest_versions, upsert_materials
from tests.geometry_cases import ELEMENTS, ELEMENTS_SCHEMA, SYSTEMS_SCHEMA, row


def _systems(spark, rows):
    return spark.createDataFrame(rows, "id long, unique_id string, ctime double, mtime double")


def test_latest_versions_order_free_and_idempotent(spark):
    rows = [(1, "u1", 1.0, 1.0), (5, "u1", 1.0, 3.0), (3, "u1", 1.0, 3.0), (2, "u2", 2.0, 2.0), (9, "u3", 0.5, 7.0)]
    a = {r["unique_id"]: r for r in latest_versions(_systems(spark, rows)).collect()}
    assert a["u1"]["current_id"] == 5 and a["u1"]["versions"] == 3 and a["u1"]["superseded_ids"] == [1, 3]
    assert a["u2"]["superseded_ids"] == [] and a["u1"]["first_ctime"] == 1.0 and a["u1"]["current_mtime"] == 3.0
    b = {r["unique_id"]: r for r in latest_versions(_systems(spark, rows[::-1]).repartition(3)).collect()}
    assert a == b
    merged = upsert_materials(None, _systems(spark, rows))
    again = upsert_materials(merged, _systems(spark, rows))
    assert sorted(r["id"] for r in again.collect()) == [2, 5, 9]
    newer = upsert_materials(again, _systems(spark, [(11, "u2", 2.0, 9.0)]))
    assert sorted(r["id"] for r in newer.collect()) == [5, 9, 11]


def test_consistency_checks(spark):
    el = spark.createDataFrame(ELEMENTS, ELEMENTS_SCHEMA)
    cell = [[2, 0, 0], [0, 2, 0], [0, 0, 20]]
    base = [row(1, cell, [6, 8], [[0, 0, 10], [1, 1, 10]]), row(2, cell, [6, 8], [[0, 0, 10], [1, 1, 10]]),
            row(3, [[2, 0, 0], [4, 0, 0], [0, 0, 20]], [6], [[0, 0, 10]])]
    short = list(row(4, cell, [6, 6], [[0, 0, 10], [1, 1, 10]]))
    short[2] = short[2][:-8]
    df = spark.createDataFrame(base + [tuple(short)], SYSTEMS_SCHEMA)
    stored = {1: (80.0, 28.01, 3), 2: (81.0, 28.01, 9), 3: (0.0, 12.011, 3), 4: (80.0, 24.022, 3)}
    extra = spark.createDataFrame([(k, *v) for k, v in stored.items()], "id long, volume double, mass double, pbc2 int")
    systems = df.drop("pbc").join(extra, "id").withColumnRenamed("pbc2", "pbc")
    species = spark.createDataFrame([(6, 1, 1), (8, 1, 1), (6, 1, 2), (8, 2, 2), (6, 1, 3)], "Z int, n long, id long")
    got = {(r["id"], r["check"]) for r in geometry.consistency_checks(systems, species, el).collect()}
    assert got == {(2, "volume"), (2, "pbc"), (2, "species"), (3, "degenerate_cell"), (4, "blob_length")}
