import os

import numpy as np

from matspark.plans import clean


def test_approx_medians_within_rank_error(spark, data_root):
    from matspark.plans.features import full_features

    data = os.path.join(data_root, "sf0.01")
    ft = full_features(spark, data)
    wide = ft.wide.toPandas()
    names = {(c.source, c.source_name): c.column_name for c in ft.schema}
    exact = {(r["source"], r["feature"]): r for r in clean.column_medians(spark, data).collect()}
    for r in clean.approx_column_medians(spark, data).collect():
        e = exact[(r["source"], r["feature"])]
        assert r["present"] == e["present"]
        vals = np.sort(wide[names[(r["source"], r["feature"])]].astype(float).dropna().to_numpy())
        n = len(vals)
        if n == 0:
            assert r["median"] is None
            continue
        ranks = np.nonzero(vals == r["median"])[0]
        if len(ranks) == 0:
            # The average of two neighbouring values.
            lo = np.searchsorted(vals, r["median"]) - 1
            ranks = np.array([lo, lo + 1])
        assert np.min(np.abs(ranks - (n - 1) / 2)) <= 0.001 * n + 1
