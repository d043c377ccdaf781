import math

from pyspark.sql import functions as F

from matspark.plans.ingest import read_features_csv, write_features_csv
from matspark.sources import ingest


def test_json_properties(spark):
    # Made-up property documents for the test, including malformed ones.
    docs = [
        (1, '{"gap": 1.5, "label": "MoS2 \\u03b3 tab\\t x", "flag": true, "nope": false, "gap": 2, "bad": NaN, "big": -Infinity, "s": "1.0", "e": ""}'),
        (2, "not json"),
        (3, "[1, 2]"),
        (4, "{}"),
    ]
    df = spark.createDataFrame(docs, "id long, key_value_pairs string")
    rows, bad = ingest.json_properties(df)
    got = {(r["id"], r["key"]): (r["num_value"], r["text_value"]) for r in rows.collect()}
    assert got[(1, "gap")] == (2.0, None)
    assert got[(1, "label")] == (None, "MoS2 γ tab\t x")
    assert got[(1, "flag")] == (1.0, None) and got[(1, "nope")] == (0.0, None)
    assert got[(1, "bad")] == (None, None)
    assert got[(1, "big")][0] == -math.inf
    assert got[(1, "s")] == (None, "1.0") and got[(1, "e")] == (None, "")
    assert len([k for k in got if k[0] == 1]) == 8
    assert sorted(r["id"] for r in bad.collect()) == [2, 3]


def test_nan_to_null_columns(spark):
    df = spark.createDataFrame([(1, float("nan"), 2.0, "x"), (2, 1.0, float("nan"), None)], "id long, a double, b double, s string")
    out, _ = ingest.nan_to_null_columns(df)
    rows = out.orderBy("id").collect()
    assert rows[0]["a"] is None and rows[0]["_nan"] == 1 and rows[1]["b"] is None


def test_csv_round_trip_keeps_text(spark, scratch):
    # Made-up text values with separators, quotes, line breaks and empty strings.
    rows = [
        (1, 1.25, 'a, "quoted"\nline\ttab'),
        (2, None, ""),
        (3, -0.1, None),
        (4, 1e300, "ünïcode ✓"),
    ]
    df = spark.createDataFrame(rows, "id long, gap double, label string")
    path = scratch + "/csv"
    write_features_csv(df, path)
    back = read_features_csv(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
    header = spark.read.text(path).first()["value"]
    assert header.split(",")[0] == "id"


def test_load_features_falls_back_in_order(spark, scratch):
    import pytest

    from matspark.plans.ingest import load_features

    df = spark.createDataFrame([(1, 2.0), (2, 3.0)], "id long, gap double")
    full = scratch + "/full"
    csv = scratch + "/csv"
    df.write.parquet(full)
    write_features_csv(df, csv)
    name, got = load_features(spark, [("clean", scratch + "/missing", "parquet"), ("full", full, "parquet"), ("csv", csv, "csv")])
    assert name == "full" and got.count() == 2
    name, got = load_features(spark, [("clean", scratch + "/missing", "parquet"), ("csv", csv, "csv")])
    assert name == "csv" and got.columns == ["id", "gap"] and dict(got.dtypes)["gap"] == "double"
    with pytest.raises(FileNotFoundError) as e:
        load_features(spark, [("clean", scratch + "/a", "parquet"), ("full", scratch + "/b", "parquet")])
    assert "clean" in str(e.value) and "full" in str(e.value)


def test_ingest_report(spark, data_root):
    import os

    from matspark.plans.ingest import ingest_materials_db

    data = os.path.join(data_root, "odd")
    rep = {r["table_name"]: r for r in ingest_materials_db(spark, data).collect()}
    for t in ("systems", "number_key_values", "text_key_values", "species"):
        raw = spark.read.parquet(os.path.join(data, f"{t}.parquet"))
        assert rep[t]["rows_read"] == raw.count() == rep[t]["rows_written"]
        assert rep[t]["distinct_ids"] == raw.select("id").distinct().where("id is not null").count()
    nan_values = spark.read.parquet(os.path.join(data, "number_key_values.parquet")).where(F.isnan("value")).count()
    assert rep["number_key_values"]["nan_to_null"] == nan_values
