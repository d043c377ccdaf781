"""Jobs over materials and their properties, compared with plain pandas and Python."""

import math
import os
from collections import Counter, defaultdict
from functools import reduce

import numpy as np
import pandas as pd
import pytest

from matspark.plans import clean, features, geometry
from matspark.plans.versions import latest_material_versions

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(params=FOLDERS)
def data(request, data_root):
    return os.path.join(data_root, request.param)


def table(data, name):
    return pd.read_parquet(f"{data}/{name}.parquet")


def test_polymorphs(spark, data):
    systems = table(data, "systems").set_index("id")
    symbols = dict(table(data, "elements")[["Z", "symbol"]].values)
    good = {r["id"] for r in geometry.decode_structures(spark, data).select("id").collect()}
    want = defaultdict(list)
    for r in latest_material_versions(spark, data).select("current_id").collect():
        numbers = np.frombuffer(systems.loc[r[0], "numbers"], "<i4") if r[0] in good else []
        if len(numbers) and all(z in symbols for z in numbers):
            counts = Counter(symbols[z] for z in numbers)
            divisor = reduce(math.gcd, counts.values())
            energy = systems.loc[r[0], "energy"]
            want["".join(f"{s}{n // divisor}" for s, n in sorted(counts.items()))].append((None if pd.isna(energy) else energy / len(numbers), r[0]))
    got = {r["id"]: r for r in geometry.rank_polymorphs(spark, data).collect()}
    assert len(got) == sum(map(len, want.values()))
    for composition, phases in want.items():
        ranked = sorted(p for p in phases if p[0] is not None)
        for energy, i in phases:
            r = got[i]
            assert (r["composition"], r["phases"], r["energy_per_atom"]) == (composition, len(phases), energy)
            assert r["position"] == (None if energy is None else ranked.index((energy, i)) + 1)
            assert r["above_lowest"] == (None if energy is None else energy - ranked[0][0])


def test_stored_values_that_differ(spark, data):
    volume = {r["id"]: r["volume"] for r in geometry.structural_descriptors(spark, data).collect()}
    counted = {r["id"]: r for r in geometry.mass_and_atom_count(spark, data).collect()}
    want = []
    for source, name in (("systems", "systems"), ("catalog", "scalar_catalog")):
        for r in table(data, name).itertuples():
            if r.id not in volume:
                continue
            for quantity, computed in (("volume", volume[r.id]), ("mass", counted[r.id]["total_mass"]), ("natoms", counted[r.id]["n_atoms"])):
                stored = getattr(r, quantity)
                if pd.isna(stored) or computed is None:
                    continue
                off = abs(stored - computed)
                relative = off / abs(computed) if computed else math.inf if off else 0.0
                if relative > 1e-6:
                    want.append((-round(relative, 9), r.id, source, quantity))
    got = geometry.stored_descriptor_drift(spark, data).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, len(want) + 1))
    assert [(r["id"], r["source"], r["quantity"]) for r in got] == [w[1:] for w in sorted(want)]


def test_standard_spellings(spark, data):
    levels = clean.category_levels(spark, data).where("level is not null").toPandas()
    levels["spelling"] = levels["level"].str.strip(" \t\r\n")
    levels["meaning"] = levels["spelling"].str.lower()
    want = set()
    for feature, rows in levels.groupby("feature"):
        if rows["meaning"].nunique() > 100:
            continue
        for _, same in rows.groupby("meaning"):
            n = same.groupby("spelling")["materials"].sum()
            standard = min(n.items(), key=lambda s: (-s[1], s[0]))[0]
            want |= {(feature, r.level, r.materials, standard, n.sum()) for r in same.itertuples()}
    assert {tuple(r) for r in clean.harmonize_text_levels(spark, data).collect()} == want


def test_standard_spelling_of_made_up_levels(spark):
    from matspark.operators.cleaning import standard_levels

    rows = [("f", "NM", 3), ("f", "nm ", 2), ("f", "nm", 1), ("f", " \t", 1), ("f", "n m", 1), ("many", "a", 1), ("many", "b", 1), ("many", "c", 1), ("many", "d", 1)]
    got = standard_levels(spark.createDataFrame(rows, "feature string, level string, materials long"), max_meanings=3).collect()
    assert {(r["level"], r["standard"], r["standard_materials"]) for r in got} == {
        ("NM", "NM", 6), ("nm ", "NM", 6), ("nm", "NM", 6), (" \t", "", 1), ("n m", "n m", 1)
    }


def test_new_records_are_cleaned_with_what_earlier_ones_taught(spark, data):
    ctime = table(data, "systems").set_index("id")["ctime"]
    since = float(ctime.median())
    got = clean.clean_new_records(spark, data, since).toPandas()
    assert set(got["id"]) == set(ctime.index[ctime >= since])
    full = features.full_features(spark, data)
    wide = full.wide.toPandas().set_index("id")
    known, new = wide[wide["ctime"] < since], wide[wide["ctime"] >= since]
    numbers = got[got["bool_value"].isna()].pivot(index="id", columns="column", values="num_value").astype(float)
    kept = [c.column_name for c in full.schema if c.source in ("system", "number", "element") and known[c.column_name].isna().mean() <= 0.5]
    assert set(numbers.columns) == set(kept)
    want = new[kept].astype(float).fillna(known[kept].astype(float).median())
    pd.testing.assert_frame_equal(numbers[kept].sort_index(), want.sort_index(), check_names=False)
    # each text feature has one indicator set, or none where the text is new
    flags = got[got["bool_value"].notna()]
    for c in full.schema:
        if c.source == "text" and f"{c.column_name}_nan" in set(flags["column"]):
            taught = {f"{c.column_name}_{v}": v for v in known[c.column_name].dropna().unique()}
            for r in flags[flags["column"].isin(taught)].itertuples():
                assert r.bool_value == (new.loc[r.id, c.column_name] == taught[r.column])
