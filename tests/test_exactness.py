"""Values that must survive storage and parsing unchanged."""

import numpy as np

from matspark.operators.properties import distinct_keys
from matspark.operators.quantiles import exact_column_medians
from matspark.plans.ingest import read_features_csv, write_features_csv
from matspark.plans.versions import upsert_materials
from matspark.sources.ingest import json_properties


def test_csv_keeps_edge_spaces_and_null_marks(spark, scratch):
    texts = [" both ", "\ttab", "", None, "\\N", "\\\\N", "\\", 'a "quote", here', "two\nlines", "é "]
    wide = spark.createDataFrame([(i, t, None if i % 2 else i / 3) for i, t in enumerate(texts)], "id long, t string, x double")
    write_features_csv(wide, scratch + "/csv")
    back = read_features_csv(spark, scratch + "/csv", wide.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, wide.collect()))


def test_only_whole_json_objects_are_read(spark):
    # deliberately broken documents, made up for the test
    docs = ['{"a": 1}', ' {"a": NaN}\n', '{"a":1} trailing', "{'a': 1}", '{"a":1},{"b":2}', '{"a":1} {"b":2}', "[1]", "1", "", None, "{}"]
    rows, bad = json_properties(spark.createDataFrame(list(enumerate(docs)), "id long, key_value_pairs string"))
    assert sorted((r.id, r.key, r.num_value) for r in rows.collect()) == [(0, "a", 1.0), (1, "a", None)]
    assert sorted(r.id for r in bad.collect()) == list(range(2, 10))


def test_returning_id_keeps_its_latest_record(spark):
    schema = "id long, unique_id string, ctime double, mtime double"
    old = spark.createDataFrame([(1, "u", 1.0, 5.0), (2, "v", 1.0, 9.0)], schema)
    new = spark.createDataFrame([(1, "u", 1.0, 7.0), (2, "v", 1.0, 3.0)], schema)
    assert sorted((r.id, r.mtime) for r in upsert_materials(old, new).collect()) == [(1, 7.0), (2, 9.0)]


def test_key_guard_counts_present_keys(spark):
    import pytest

    keys = spark.createDataFrame([("a",), ("b",), ("c",), (None,)], "key string")
    assert distinct_keys(keys, 3) == ["a", "b", "c"]
    with pytest.raises(ValueError):
        distinct_keys(keys, 2)


def test_column_medians_read_columns_side_by_side(spark):
    """Many equal values, an even count, missing ones and a column without any."""
    rnd = np.random.default_rng(3)
    x, y = rnd.normal(0, 1, 3001), np.where(rnd.random(3001) < 0.7, 1.0, rnd.random(3001))
    rows = [(float(a), float(b), float("nan") if i % 2 else float(i), None) for i, (a, b) in enumerate(zip(x, y))]
    table = spark.createDataFrame(rows[:3000], "`a.b` double, same double, half double, none double").repartition(3)
    for accuracy in (10000, 20):
        found = {r["column_name"]: (r["present"], r["median"]) for r in exact_column_medians(table, table.columns, accuracy).collect()}
        assert found == {"a.b": (3000, np.median(x[:3000])), "same": (3000, 1.0), "half": (1500, 1499.0)}
