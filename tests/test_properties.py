import math

from pyspark.sql import functions as F

from matspark.operators import cleaning, composition, features, joins, properties


def test_resolve_repeat_conflict_and_nan(spark):
    kv = spark.createDataFrame(
        [("gap", 1.0, 1), ("gap", 1.0, 1), ("gap", 1.0, 2), ("gap", 2.0, 2), ("gap", float("nan"), 3), ("gap", None, 3), ("A", 1.0, 1), ("a", 2.0, 1)],
        "key string, value double, id long",
    )
    r = {(x["id"], x["key"]): x for x in properties.resolve_pairs(kv, numeric=True).collect()}
    assert r[(1, "gap")]["value"] == 1.0 and not r[(1, "gap")]["conflict"]
    assert r[(2, "gap")]["value"] is None and r[(2, "gap")]["conflict"]
    assert r[(3, "gap")]["value"] is None and not r[(3, "gap")]["conflict"]
    assert r[(1, "A")]["value"] == 1.0 and r[(1, "a")]["value"] == 2.0


def test_clean_key_values_drops_orphans(spark):
    systems = spark.createDataFrame([(1,), (2,)], "id long")
    kv = spark.createDataFrame([("gap", 1.0, 1), ("gap", 5.0, 9), ("gap", 1.0, 2), ("gap", 3.0, 2)], "key string, value double, id long")
    clean, quarantine, orphans = properties.clean_key_values(kv, systems)
    assert [(r["id"], r["value"]) for r in clean.collect()] == [(1, 1.0)]
    assert sorted(r["value"] for r in quarantine.collect()) == [1.0, 3.0]
    assert orphans.collect()[0]["orphan_rows"] == 1


def test_composition_average_and_unknown(spark):
    species = spark.createDataFrame([(8, 2, 1), (8, 4, 1), (0, 1, 1), (1, 2, 2)], "Z int, n long, id long")
    elements = spark.createDataFrame([(1, "H", 1.0, 0.3), (8, "O", 16.0, 0.7)], "Z int, symbol string, mass double, covalent_radius double")
    counts = {(r["id"], r["symbol"]): r["count"] for r in composition.element_counts(species, elements).collect()}
    assert counts == {(1, "O"): 3.0, (2, "H"): 2.0}


def test_composition_cells_zero_and_null(spark):
    systems = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    counts = spark.createDataFrame([(1, "O", 3.0), (2, "H", 2.0)], "id long, symbol string, count double")
    cells = {(r["id"], r["symbol"]): r["count"] for r in composition.composition_cells(systems, counts, ["H", "O"]).collect()}
    assert cells[(1, "H")] == 0.0 and cells[(1, "O")] == 3.0
    assert cells[(3, "H")] is None and cells[(3, "O")] is None


def test_fractions(spark):
    wide = spark.createDataFrame([(1, 1.0, 2.0), (2, 0.0, 0.0), (3, None, None)], "id long, el_H double, `el.O` double")
    found = composition.composition_fractions(wide, {"el_H": "H", "el.O": "O"})
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    f = {(r["id"], symbol): r[symbol] for r in found.collect() for symbol in ("H", "O")}
    assert math.isclose(f[(1, "H")], 1 / 3) and math.isclose(f[(1, "O")], 2 / 3)
    assert f[(2, "H")] == 0.0 and f[(3, "O")] == 0.0


def test_schema_names_unique_ignoring_case():
    schema = features.feature_schema(["A", "a", "gap", "mass"], ["label"], ["C"], with_descriptors=True)
    names = [c.column_name for c in schema]
    assert len({n.lower() for n in names}) == len(names)
    by_src = {(c.source, c.source_name): c.column_name for c in schema}
    assert by_src[("number", "A")] == "A" and by_src[("number", "a")] == "a_2"
    assert by_src[("number", "mass")] == "mass_2"
    assert by_src[("element", "C")] == "el_C"
    assert [c.column_name for c in schema if c.source == "descriptor"][:3] == ["a_cell", "b_cell", "c_cell"]


def test_one_hot_exactly_one_true(spark):
    wide = spark.createDataFrame([(1, "x"), (2, "y"), (3, None), (4, "")], "id long, family string")
    col = features.FeatureColumn(1, "family", "text", "family", "string")
    levels = cleaning.category_levels(wide, [col], 100)
    inds, refused = cleaning.plan_indicators([col], levels, ["id"], 100)
    assert [i.name for i in inds] == ["family_", "family_x", "family_y", "family_nan"]
    state = cleaning.CleanState([], {}, inds, refused)
    rows = cleaning.apply_clean(wide, state).collect()
    for r in rows:
        assert sum(bool(r[i.name]) for i in inds) == 1


def test_level_guard_refuses_identifier_columns(spark):
    wide = spark.createDataFrame([(i, f"u{i}") for i in range(20)], "id long, uid string")
    col = features.FeatureColumn(1, "uid", "text", "uid", "string")
    levels = cleaning.category_levels(wide, [col], 5)
    inds, refused = cleaning.plan_indicators([col], levels, ["id"], 5)
    assert inds == [] and refused == ["uid"]


def test_missing_fractions_nan_counts(spark):
    wide = spark.createDataFrame([(1, 1.0, "x"), (2, float("nan"), None), (3, None, "y"), (4, 2.0, "z")], "id long, gap double, family string")
    schema = [
        features.FeatureColumn(0, "id", "id", "id", "bigint"),
        features.FeatureColumn(1, "gap", "number", "gap", "double"),
        features.FeatureColumn(2, "family", "text", "family", "string"),
    ]
    mf = {r["feature"]: (r["missing"], r["fraction"]) for r in features.missing_fractions(wide, schema).collect()}
    assert mf["gap"] == (2, 0.5) and mf["family"] == (1, 0.25)
    d = {r["feature"]: r["dropped"] for r in cleaning.drop_decisions(features.missing_fractions(wide, schema)).collect()}
    assert d == {"gap": False, "family": False}


def test_parts_of_the_wide_table_follow_the_number_of_materials(spark, monkeypatch):
    """Each task assembles a bounded number of materials, however well the rows compress."""
    monkeypatch.setattr(joins.spread_by_id, "__kwdefaults__", {"task_rows": 100, "rows": None})
    elements = spark.createDataFrame([(8, "O", 16.0, 0.7)], "Z int, symbol string, mass double, covalent_radius double")
    systems = lambda n: spark.range(n).select("id", *[F.lit(1).cast("bigint" if c in features.INTEGER_SYSTEM_FEATURES else "double").alias(c) for c in features.SYSTEM_FEATURES])
    for n, least in ((20, 1), (1000, 40)):
        ids = spark.range(n)
        parts = features.resolve_parts(
            systems(n), ids.select(F.lit("gap").alias("key"), F.lit(1.0).alias("value"), "id"),
            ids.select(F.lit("label").alias("key"), F.lit("x").alias("value"), "id"), ids.select(F.lit(8).alias("Z"), F.lit(2).cast("long").alias("n"), "id"), elements,
        )
        wide = features.assemble_wide(parts)
        assert wide.count() == n and wide.select(F.spark_partition_id()).distinct().count() >= 0.9 * least
        assert wide.select("gap", "label", "el_O").distinct().collect() == [(1.0, "x", 2.0)]


def test_key_values_are_cleaned_by_many_tasks(spark, monkeypatch):
    """The number of tasks follows the rows, not their compressed size."""
    monkeypatch.setattr(joins.spread_by_id, "__kwdefaults__", {"task_rows": 100, "rows": None})
    kv = spark.range(2000).select(F.lit("gap").alias("key"), F.lit(1.0).alias("value"), "id")
    clean, _, _ = properties.clean_key_values(*joins.spread_by_id(kv, spark.range(2000)))
    assert clean.count() == 2000 and clean.select(F.spark_partition_id()).distinct().count() >= 36
