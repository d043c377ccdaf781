def test_composition_outliers_report(spark, data_root):
    import os

    from matspark.plans import model as pm

    data = os.path.join(data_root, "sf0.001")
    out = pm.composition_outliers(spark, data).orderBy("rank").collect()
    pred = pm.predict_composition(spark, data).toPandas()
    pred["err"] = (pred["predicted"] - pred["actual"]).abs()
    totals = pred.groupby("id")["err"].sum().sort_values(ascending=False)
    assert [r["rank"] for r in out] == list(range(1, min(20, len(totals)) + 1))
    assert abs(out[0]["total_error"] - totals.iloc[0]) < 1e-9
    worst = pred[pred["id"] == out[0]["id"]].sort_values("err").iloc[-1]
    assert out[0]["worst_element"] == worst["element"]
