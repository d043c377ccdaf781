import os

import pandas as pd

from matspark.plans import features


def test_element_prevalence_matches_pandas(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    got = {r["symbol"]: r for r in features.element_prevalence(spark, data).collect()}
    cells = features.pivot_composition(spark, data).toPandas()
    n = cells["id"].nunique()
    cells["count"] = cells["count"].fillna(0.0)
    cells["total"] = cells.groupby("id")["count"].transform("sum")
    cells["fraction"] = (cells["count"] / cells["total"]).where(cells["total"] > 0, 0.0)
    for sym, g in cells.groupby("symbol"):
        present = g[g["count"] > 0]
        r = got[sym]
        assert r["materials"] == len(present)
        assert abs(r["share"] - len(present) / n) < 1e-12
        if len(present):
            assert abs(r["mean_fraction"] - present["fraction"].mean()) < 1e-12
        assert abs(r["total_count"] - g["count"].sum()) < 1e-9


def test_element_prevalence_reads_the_wide_table_once(spark, data_root):
    """Joining a cell for each material and element would send millions of them to every task."""
    found = features.element_prevalence(spark, os.path.join(data_root, "sf0.001"))
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_clean_table_matches_pandas(spark, data_root):
    from matspark.plans.clean import clean_table
    from matspark.plans.features import full_features

    data = os.path.join(data_root, "odd")
    ft = full_features(spark, data)
    wide = ft.wide.toPandas().set_index("id")
    kinds = {c.column_name: c for c in ft.schema if c.source != "id"}
    frac = wide.isna().mean()
    kept = [c for c in wide.columns if frac[c] <= 0.5]
    numeric = [c for c in kept if kinds[c].source in ("system", "number", "element")]
    text = [c for c in kept if kinds[c].source == "text"]
    want = wide[numeric].astype(float)
    want = want.fillna(want.median())
    ct = clean_table(spark, data)
    got = ct.table.toPandas().set_index("id").sort_index()
    want = want.sort_index()
    assert [c.column_name for c in ct.state.numeric] == numeric
    pd.testing.assert_frame_equal(got[numeric], want, check_exact=False, rtol=1e-12, check_dtype=False)
    by_col = {}
    for ind in ct.state.indicators:
        by_col.setdefault(ind.column_name, []).append(ind)
    names = [i.name for i in ct.state.indicators]
    assert len({n.lower() for n in names}) == len(names)
    for c in text:
        levels = set(wide[c].dropna().unique())
        if len(levels) > 100:
            assert c in ct.state.refused
            continue
        inds = by_col[c]
        assert {i.level for i in inds if i.level is not None} == levels
        for ind in inds:
            want_col = wide[c].isna() if ind.level is None else (wide[c] == ind.level)
            assert got[ind.name].astype(bool).tolist() == want_col.sort_index().tolist(), ind.name
