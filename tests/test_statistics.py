import math

from pyspark.sql import functions as F

from matspark.operators import cleaning
from matspark.operators.features import FeatureColumn
from matspark.operators.quantiles import approx_medians, exact_medians


def _long(spark, values, group="g"):
    return spark.createDataFrame([(group, v) for v in values], "g string, x double")


def test_exact_median_against_sorting(spark):
    import random

    rnd = random.Random(7)
    rows = []
    for g in range(5):
        n = rnd.randint(1, 3000)
        vals = [float(rnd.randint(-50, 50)) for _ in range(n)]
        rows += [(f"g{g}", v) for v in vals]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r["g"]: r["median"] for r in exact_medians(df, "g", "x", accuracy=100).collect()}
    for g in {r[0] for r in rows}:
        vals = sorted(v for k, v in rows if k == g)
        n = len(vals)
        want = (vals[(n - 1) // 2] + vals[n // 2]) / 2
        assert got[g] == want


def test_median_orders_each_distinct_value_once(spark):
    df = _long(spark, [3.0] * 4000 + [1.0] * 10 + [9.0] * 10)
    assert exact_medians(df, "g", "x").collect()[0]["median"] == 3.0
    even = _long(spark, [1.0] * 500 + [2.0] * 500)
    medians = exact_medians(even, "g", "x")
    assert medians.collect()[0]["median"] == 1.5
    plan = medians._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [_g" in plan.split("Window [", 1)[1]


def test_levels_of_an_identifier_column_need_no_window(spark):
    wide = spark.createDataFrame([(i, f"u{i}", "ab"[i % 2] if i % 5 else None) for i in range(300)], "id long, uid string, kind string")
    text = [FeatureColumn(i, c, "text", c, "string") for i, c in enumerate(["uid", "kind"])]
    levels = cleaning.category_levels(wide, text, max_levels=100)
    assert "Window" not in levels._jdf.queryExecution().optimizedPlan().toString()
    rows = levels.collect()
    assert {(r["column_name"], r["feature_levels"], r["encodable"]) for r in rows} == {("uid", 300, False), ("kind", 2, True)}
    assert {r["level"]: r["materials"] for r in rows if r["column_name"] == "kind"} == {"a": 120, "b": 120, None: 60}


def test_approx_median_rank_error(spark):
    vals = [float(i) for i in range(10001)]
    df = _long(spark, vals)
    m = approx_medians(df, "g", "x").collect()[0]["median"]
    assert abs(m - 5000.0) <= 0.001 * len(vals)
