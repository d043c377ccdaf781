"""The training table, its statistics and the saved model, compared with pandas."""

import os

import numpy as np
import pandas as pd
import pytest

from matspark.operators.geometry import DEFAULT_MULT
from matspark.plans import clean, geometry, ingest, model

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(params=FOLDERS)
def data(request, data_root):
    return os.path.join(data_root, request.param)


def parts(spark, data):
    """The clean table and the descriptors under their names in the joined table."""
    table = clean.clean_table(spark, data).table.toPandas()
    found = geometry.structural_descriptors(spark, data).toPandas()
    taken = {c.lower() for c in table.columns} - {"id"}
    names = dict(model.descriptor_names(spark, data))
    assert set(names) == set(found.columns) - {"id"} and not taken & {n.lower() for n in names.values()}
    return table, found.rename(columns=names)


def test_features_are_filled_and_ordered(spark, data):
    table, found = parts(spark, data)
    joined = table.merge(found, on="id").set_index("id")
    roles = model.split_features_targets(spark, data).toPandas().sort_values("position")
    features = list(roles[roles["role"] == "feature"]["column_name"])
    targets = list(roles[roles["role"] == "target"]["column_name"])
    elements = {c.column_name for c in clean.clean_table(spark, data).state.numeric if c.source == "element"}
    assert set(targets) == elements and not elements & set(features)
    assert sorted(features + targets) == sorted(joined.columns)

    want = joined.astype(float).fillna(0.0)
    cells = model.fill_zero_features(spark, data).toPandas()
    assert len(cells) == want.size
    got = cells.pivot(index="id", columns="column", values="value")
    pd.testing.assert_frame_equal(got[want.columns].sort_index(), want.sort_index(), check_names=False)

    vectors = {r["id"]: r["vector"] for r in model.build_search_corpus(spark, data).collect()}
    assert set(vectors) == set(want.index)
    for i, row in zip(want.index, want[features].to_numpy("float32")):
        assert np.array_equal(np.array(vectors[i], "float32"), row)


def test_filled_table_is_read_once(spark, data_root):
    """Features and targets lie in one row; only the clean table and the descriptors are joined."""
    plan = model.fill_zero_features(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1


def test_cutoffs_are_scaled_radii(spark, data):
    radius = pd.read_parquet(f"{data}/elements.parquet").set_index("Z")["covalent_radius"].to_dict()
    atoms = geometry.explode_atoms(spark, data).toPandas()
    got = geometry.atom_cutoffs(spark, data).toPandas().set_index(["id", "atom_idx"])["cutoff"]
    assert len(got) == len(atoms)
    want = [DEFAULT_MULT * radius.get(z, np.nan) for z in atoms["Z"]]
    np.testing.assert_allclose(got[list(zip(atoms["id"], atoms["atom_idx"]))].astype(float), want)


def test_answers_to_requests(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    scores = model.evaluate_composition_model(spark, data).toPandas()
    best = scores[scores["element"] != "overall"].sort_values(["r2", "element"], ascending=[False, True]).head(5)
    top = model.top_elements_by_r2(spark, data).toPandas().sort_values("rank")
    assert list(top["element"]) == list(best["element"])
    elements = set(scores["element"]) - {"overall"}

    nearest = {}
    for r in model.nearest_materials(spark, data).orderBy("request_id", "rank").collect():
        nearest.setdefault(r["request_id"], []).append((r["id"], r["distance"]))
    saved = model.load_bundle(spark, model.bundle(spark, data).path)
    roles = model.split_features_targets(spark, data).where("role = 'feature'").orderBy("position").collect()
    assert saved.features == [r["column_name"] for r in roles] and set(saved.elements) == elements
    answers = model.recommend_materials(spark, data).collect()
    valid = {r["request_id"] for r in model.parse_requests(spark, data).where("valid").collect()}
    assert {r["request_id"] for r in answers} == valid
    for r in answers:
        assert list(zip(r["neighbor_ids"], r["distances"])) == nearest[r["request_id"]]
        assert set(r["composition"]) == elements and all(0 <= f <= 1 for f in r["composition"].values())


def test_best_stored_features_are_found(spark, data_root, monkeypatch, scratch):
    data = os.path.join(data_root, "sf0.001")
    places = [(name, f"{scratch}/{name}", kind) for name, _, kind in ingest.feature_sources(spark, data)]
    monkeypatch.setattr(ingest, "feature_sources", lambda spark, data_dir: places)
    with pytest.raises(FileNotFoundError, match="clean.*full.*csv"):
        ingest.load_features_fallback(spark, data, build=False)
    rows = spark.createDataFrame([(1, 2.0), (2, 3.0)], "id long, gap double")
    ingest.write_features_csv(rows, places[2][1])
    assert tuple(ingest.load_features_fallback(spark, data).first()) == ("csv", 2, 2)
    rows.limit(1).write.parquet(places[1][1])
    assert tuple(ingest.load_features_fallback(spark, data).first()) == ("full", 1, 2)
