"""Model and search jobs: merged training table, forests, corpus, requests.

The training table is the clean table joined with the descriptors. The
element columns are the targets; all other columns are features. Models
are stored as a bundle (forests, ordered features and elements,
medians learned on training rows) that the recommendation jobs load.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matspark.functions.columns import col_ref, nan_to_null
from matspark.operators import composition, features as feat, model as M, requests as R, search
from matspark.operators.forests import Forests
from matspark.operators.quantiles import exact_medians
from matspark.plans.clean import clean_table
from matspark.plans.features import composition_fractions, full_features
from matspark.plans.geometry import descriptors
from matspark.plans.store import exists, stage_dir, write_parquet
from matspark.sources.tables import Tables

TREES = 100
SEED = 42
MAX_DEPTH = 6
SUBSET = "onethird"
TEST_SIZE = 0.2


@dataclass
class Merged:
    """Clean table inner-joined with descriptors, and its column roles."""

    table: DataFrame
    features: list[str]
    targets: list[str]  # element column names
    elements: list[str]  # element symbols, same order as targets
    numeric: list[str]  # clean numeric columns imputed by medians
    booleans: list[str]
    descriptor_names: list[str]


def descriptor_names(spark: SparkSession, data_dir: str) -> list[tuple[str, str]]:
    ft = full_features(spark, data_dir)
    nk = [c.source_name for c in ft.schema if c.source == "number"]
    tk = [c.source_name for c in ft.schema if c.source == "text"]
    sy = [c.source_name for c in ft.schema if c.source == "element"]
    full = feat.feature_schema(nk, tk, sy, with_descriptors=True)
    return [(c.source_name, c.column_name) for c in full if c.source == "descriptor"]


def merged(spark: SparkSession, data_dir: str) -> Merged:
    ct = clean_table(spark, data_dir)
    names = descriptor_names(spark, data_dir)
    d = descriptors(spark, data_dir).select("id", *[col_ref(src).alias(dst) for src, dst in names])
    table = ct.table.join(d, "id", "inner")
    targets = [c.column_name for c in ct.state.numeric if c.source == "element"]
    elements = [c.source_name for c in ct.state.numeric if c.source == "element"]
    numeric = [c.column_name for c in ct.state.numeric if c.source != "element"]
    booleans = [i.name for i in ct.state.indicators]
    dnames = [dst for _, dst in names]
    feats = numeric + booleans + dnames
    return Merged(table, feats, targets, elements, numeric, booleans, dnames)


def zero_filled(m: Merged, targets: bool = False) -> DataFrame:
    """Every NULL or NaN number becomes 0 and booleans become 1 or 0.

    The element targets are left out unless ``targets`` is set."""
    cols = [F.col("id")]
    for c in m.numeric + m.descriptor_names + (m.targets if targets else []):
        cols.append(F.coalesce(nan_to_null(col_ref(c).cast("double")), F.lit(0.0)).alias(c))
    for c in m.booleans:
        cols.append(F.coalesce(col_ref(c), F.lit(False)).cast("double").alias(c))
    return m.table.select(*cols)


# ---------------------------------------------------------------- queries: inputs


def split_features_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's ordered input features and element targets."""
    m = merged(spark, data_dir)
    rows = [("feature", i, c) for i, c in enumerate(m.features)] + [("target", i, c) for i, c in enumerate(m.targets)]
    return spark.createDataFrame(rows, "role string, position int, column_name string")


def fill_zero_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean features joined with descriptors, zero-filled, in cell form."""
    m = merged(spark, data_dir)
    cols = m.numeric + m.booleans + m.descriptor_names + m.targets
    structs = F.array(*[F.struct(F.lit(c).alias("column"), col_ref(c).alias("value")) for c in cols])
    return zero_filled(m, targets=True).select("id", F.inline(structs))


def search_corpus(spark: SparkSession, data_dir: str, reuse: bool = True) -> DataFrame:
    """(id, vector) per material in model feature order, written once."""
    base = stage_dir(spark, data_dir, "search_corpus")
    if not (reuse and exists(spark, base + "/_SUCCESS")):
        m = merged(spark, data_dir)
        z = zero_filled(m)
        vec = F.array(*[col_ref(c).cast("float") for c in m.features])
        write_parquet(z.select("id", vec.alias("vector")), base)
    return spark.read.parquet(base)


def search_index(spark: SparkSession, data_dir: str) -> search.KnnIndex:
    """The search tree over the corpus, built once an input."""
    path = stage_dir(spark, data_dir, "search_index")
    if exists(spark, path + "/complete/_SUCCESS"):
        return search.KnnIndex.open(spark, path)
    return search.KnnIndex.build(search_corpus(spark, data_dir), path)


def build_search_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The searchable float vector of every known material."""
    return search_corpus(spark, data_dir)


def train_test_split(spark: SparkSession, data_dir: str, test_size: float = TEST_SIZE, seed: int = SEED) -> DataFrame:
    """Seeded 80/20 split of the merged table's ids."""
    base = stage_dir(spark, data_dir, f"split_{test_size}_{seed}")
    if not exists(spark, base + "/_SUCCESS"):
        m = merged(spark, data_dir)
        write_parquet(M.seeded_split(m.table.select("id"), test_size, seed), base)
    return spark.read.parquet(base)


def labels(spark: SparkSession, data_dir: str, elements: list[str]) -> DataFrame:
    """Composition fractions, one label column per element."""
    ft = full_features(spark, data_dir)
    names = {e: f"y_{i}" for i, e in enumerate(elements)}
    every = {c.column_name: names.get(c.source_name, f"_{i}") for i, c in enumerate(ft.schema) if c.source == "element"}
    return composition.composition_fractions(ft.wide, every).select("id", *names.values())


# ---------------------------------------------------------------- model bundle


@dataclass
class Bundle:
    model: Forests
    features: list[str]
    elements: list[str]
    medians: dict[str, float | None]
    path: str


def model_frame(m: Merged, rows: DataFrame, medians: dict[str, float | None]) -> DataFrame:
    """Model inputs f0..fN for the given ids: numeric features imputed with
    the training medians, remaining missing values 0, booleans 1 or 0."""
    t = m.table.join(rows, "id", "left_semi")
    cols = [F.col("id")]
    for i, c in enumerate(m.features):
        if c in m.booleans:
            e = F.coalesce(col_ref(c), F.lit(False)).cast("double")
        else:
            raw = nan_to_null(col_ref(c).cast("double"))
            med = medians.get(c)
            e = F.coalesce(raw, F.lit(med).cast("double"), F.lit(0.0))
        cols.append(e.alias(f"f{i}"))
    return t.select(*cols)


def raw_numeric(spark: SparkSession, data_dir: str, m: Merged) -> DataFrame:
    """The merged table with clean numeric columns replaced by raw wide values."""
    ft = full_features(spark, data_dir)
    raw = ft.wide.select("id", *[col_ref(c) for c in m.numeric])
    rest = m.table.select("id", *[col_ref(c) for c in m.booleans + m.descriptor_names + m.targets])
    return raw.join(rest, "id", "inner")


def bundle(
    spark: SparkSession,
    data_dir: str,
    trees: int = TREES,
    seed: int = SEED,
    max_depth: int = MAX_DEPTH,
    subset: str = SUBSET,
    reuse: bool = True,
) -> Bundle:
    """Train (or load) the composition model bundle of an input folder."""
    base = stage_dir(spark, data_dir, f"model_bundle_t{trees}_d{max_depth}_{subset}_s{seed}")
    if reuse and exists(spark, base + "/manifest/_SUCCESS"):
        return load_bundle(spark, base)
    m = merged(spark, data_dir)
    split = train_test_split(spark, data_dir)
    train_ids = split.where(F.col("split") == "train").select("id")
    m_raw = Merged(raw_numeric(spark, data_dir, m), m.features, m.targets, m.elements, m.numeric, m.booleans, m.descriptor_names)
    # Cleaning state fitted on training rows only.
    train_raw = m_raw.table.join(train_ids, "id", "left_semi")
    med_rows = exact_medians(feat.numeric_long(train_raw, m.numeric), "column_name", "x").collect() if m.numeric else []
    medians = {r["column_name"]: r["median"] for r in med_rows}
    lab = labels(spark, data_dir, m.elements)
    frame = model_frame(m_raw, train_ids, medians).join(lab, "id", "inner")
    frame = frame.fillna(0.0, subset=[f"y_{i}" for i in range(len(m.elements))] or None)
    targets = {e: f"y_{i}" for i, e in enumerate(m.elements)}
    model = M.fit_forests(
        frame, [f"f{i}" for i in range(len(m.features))], targets, trees=trees, seed=seed, max_depth=max_depth, subset=subset
    )
    M.save_forests(model, base + "/forests")
    manifest = [("feature", i, c) for i, c in enumerate(m.features)] + [("element", i, e) for i, e in enumerate(m.elements)]
    write_parquet(spark.createDataFrame([(c, med) for c, med in medians.items()], "column_name string, median double").coalesce(1), base + "/medians")
    write_parquet(spark.createDataFrame(manifest, "kind string, position int, name string").coalesce(1), base + "/manifest")
    # The fitted model is the saved one; keep it instead of reading it back.
    b = Bundle(model, list(m.features), list(m.elements), medians, base)
    _LOADED[base] = b
    return b


_LOADED: dict[str, Bundle] = {}


def load_bundle(spark: SparkSession, base: str, fresh: bool = False) -> Bundle:
    """Load a saved bundle; loaded bundles are kept per process unless ``fresh``."""
    if not fresh and base in _LOADED:
        return _LOADED[base]
    rows = spark.read.parquet(base + "/manifest").collect()
    feats = [r["name"] for r in sorted((r for r in rows if r["kind"] == "feature"), key=lambda r: r["position"])]
    els = [r["name"] for r in sorted((r for r in rows if r["kind"] == "element"), key=lambda r: r["position"])]
    model = M.load_forests(base + "/forests", len(els), [f"f{i}" for i in range(len(feats))])
    med = {r["column_name"]: r["median"] for r in spark.read.parquet(base + "/medians").collect()}
    b = Bundle(model, feats, els, med, base)
    if not fresh:
        _LOADED[base] = b
    return b


def predict_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted and actual element fractions of the held-out materials."""
    b = bundle(spark, data_dir)
    m = merged(spark, data_dir)
    m_raw = Merged(raw_numeric(spark, data_dir, m), m.features, m.targets, m.elements, m.numeric, m.booleans, m.descriptor_names)
    test_ids = train_test_split(spark, data_dir).where(F.col("split") == "test").select("id")
    frame = model_frame(m_raw, test_ids, b.medians)
    pred = M.predictions(b.model, frame, b.elements)
    actual = composition_fractions(spark, data_dir).select(
        "id", F.col("symbol").alias("element"), F.col("fraction").alias("actual")
    )
    return pred.join(actual, ["id", "element"], "left").select("id", "element", "predicted", "actual")


def evaluate_composition_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """R2 and MAE per element on held-out materials, and their averages."""
    return M.scores(predict_composition(spark, data_dir))


def train_composition_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, score and save the composition model; one row per element."""
    b = bundle(spark, data_dir)
    sc = spark.read.parquet(_scores(spark, data_dir, b)).where(F.col("element") != "overall")
    return sc.select("element", "r2", "mae")


def _scores(spark: SparkSession, data_dir: str, b: Bundle) -> str:
    path = b.path + "/scores"
    if not exists(spark, path + "/_SUCCESS"):
        write_parquet(evaluate_composition_model(spark, data_dir).coalesce(1), path)
        sc = spark.read.parquet(path)
        overall = sc.where(F.col("element") == "overall").collect()
        top = top_elements_by_r2(spark, data_dir).collect()
        if overall:
            print(f"overall R2 {overall[0]['r2']}, MAE {overall[0]['mae']}")
        print("top elements by R2: " + ", ".join(f"{r['element']} ({r['r2']:.3f})" for r in top if r["r2"] is not None))
    return path


def fit_composition_forests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per target element: trees, training rows and feature count."""
    b = bundle(spark, data_dir)
    n_train = train_test_split(spark, data_dir).where(F.col("split") == "train").count()
    counts = M.forest_count(b.model)
    rows = [(e, int(t), int(n_train), len(b.features)) for e, t in counts]
    return spark.createDataFrame(rows, "element string, trees int, train_rows bigint, feature_count int")


def top_elements_by_r2(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k elements predicted best, by R2."""
    from pyspark.sql import Window

    b = bundle(spark, data_dir)
    path = b.path + "/scores"
    sc = spark.read.parquet(path) if exists(spark, path + "/_SUCCESS") else evaluate_composition_model(spark, data_dir)
    per = sc.where(F.col("element") != "overall")
    order = [F.desc_nulls_last("r2"), F.asc("element")]
    top = per.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "element", "r2")


def model_bundle_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered features and elements of the saved and reloaded bundle, after
    checking that the reloaded model predicts what the saved one did."""
    b = bundle(spark, data_dir)
    again = load_bundle(spark, b.path, fresh=True)
    m = merged(spark, data_dir)
    m_raw = Merged(raw_numeric(spark, data_dir, m), m.features, m.targets, m.elements, m.numeric, m.booleans, m.descriptor_names)
    test_ids = train_test_split(spark, data_dir).where(F.col("split") == "test").select("id")
    frame = model_frame(m_raw, test_ids, b.medians)
    p1 = M.predictions(b.model, frame, b.elements).withColumnRenamed("predicted", "p1")
    p2 = M.predictions(again.model, frame, again.elements).withColumnRenamed("predicted", "p2")
    diff = p1.join(p2, ["id", "element"], "full").where(~F.col("p1").eqNullSafe(F.col("p2"))).limit(1).count()
    if diff:
        raise AssertionError("reloaded model predicts differently from the saved one")
    return spark.read.parquet(b.path + "/manifest").select("kind", "position", "name")


# ---------------------------------------------------------------- requests


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests' command-line words as property maps; invalid ones quarantined."""
    parsed = R.parse_requests(Tables(spark, data_dir).requests)
    base = stage_dir(spark, data_dir, "requests")
    write_parquet(parsed, base + "/parsed")
    out = spark.read.parquet(base + "/parsed")
    write_parquet(out.where(~F.col("valid")).select("request_id", "error"), base + "/quarantine")
    return out


def model_features(spark: SparkSession, data_dir: str) -> list[str]:
    return merged(spark, data_dir).features


def request_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid requests as vectors in model feature order, with ignored keys."""
    parsed = R.parse_requests(Tables(spark, data_dir).requests)
    return R.request_vectors(parsed, model_features(spark, data_dir))


def nearest_materials(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Exact k nearest materials per valid request."""
    rv = request_vectors(spark, data_dir).select(F.col("request_id").alias("qid"), "vector")
    res = search_index(spark, data_dir).search(rv, k)
    return res.select(F.col("qid").alias("request_id"), "rank", "id", "distance")


def approx_nearest_materials(spark: SparkSession, data_dir: str, k: int = 5, probes: int | None = None) -> DataFrame:
    """Approximate k nearest materials per valid request, scanning only the
    nearest groups of the corpus."""
    rv = request_vectors(spark, data_dir).select(F.col("request_id").alias("qid"), "vector")
    res = search_index(spark, data_dir).search(rv, k, exact=False, probes=probes)
    return res.select(F.col("qid").alias("request_id"), "rank", "id", "distance")


def recommend(spark: SparkSession, requests: DataFrame, data_dir: str, k: int = 5, index: search.KnnIndex | None = None) -> DataFrame:
    """Composition and nearest materials for a table of raw requests."""
    b = bundle(spark, data_dir)
    index = index or search_index(spark, data_dir)
    parsed = R.parse_requests(requests)
    rv = R.request_vectors(parsed, b.features)
    inputs = rv.select("request_id", *[F.col("vector")[i].cast("double").alias(f"f{i}") for i in range(len(b.features))])
    pred = M.predictions(b.model, inputs, b.elements, key="request_id")
    comp = pred.groupBy("request_id").agg(F.map_from_entries(F.collect_list(F.struct("element", "predicted"))).alias("composition"))
    nn = index.search(rv.select(F.col("request_id").alias("qid"), "vector"), k=k)
    lists = nn.groupBy("qid").agg(F.array_sort(F.collect_list(F.struct("rank", "id", "distance"))).alias("_n"))
    lists = lists.select(
        F.col("qid").alias("request_id"),
        F.transform("_n", lambda s: s["id"]).alias("neighbor_ids"),
        F.transform("_n", lambda s: s["distance"]).alias("distances"),
    )
    out = rv.select("request_id", "ignored_keys").join(comp, "request_id", "left").join(lists, "request_id", "left")
    return out.select(
        "request_id",
        "composition",
        F.coalesce("neighbor_ids", F.array().cast("array<bigint>")).alias("neighbor_ids"),
        F.coalesce("distances", F.array().cast("array<double>")).alias("distances"),
        "ignored_keys",
    )


def recommend_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted composition and the five nearest materials per valid request."""
    req = Tables(spark, data_dir).requests
    parsed = R.parse_requests(req)
    base = stage_dir(spark, data_dir, "recommendations")
    write_parquet(parsed.where(~F.col("valid")).select("request_id", "error"), base + "/quarantine")
    return recommend(spark, req, data_dir)


def prompt_table(answers: DataFrame, parsed: DataFrame) -> DataFrame:
    """One text per answered request for a language model to summarize:
    the requested properties and predicted fractions as indented JSON (keys
    sorted), the nearest material ids and their distances to three decimals."""

    def sorted_json(c):
        return F.to_json(F.map_from_entries(F.array_sort(F.map_entries(c))), {"pretty": "true"})

    j = answers.join(parsed.select("request_id", "props"), "request_id")
    dists = F.array_join(F.transform("distances", lambda d: F.format_string("%.3f", d)), ", ")
    text = F.concat_ws(
        "\n",
        F.lit("Requested properties:"),
        sorted_json(F.col("props")),
        F.lit("Predicted composition (element fractions):"),
        sorted_json(F.col("composition")),
        F.concat(F.lit("Nearest known materials: "), F.array_join(F.col("neighbor_ids").cast("array<string>"), ", ")),
        F.concat(F.lit("Squared feature distances: "), dists),
        F.concat(F.lit("Ignored properties: "), F.array_join("ignored_keys", ", ")),
    )
    return j.select("request_id", text.alias("prompt"))


def recommendation_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prompt text of every answered request, the input of a summarizing chat model."""
    parsed = R.parse_requests(Tables(spark, data_dir).requests)
    return prompt_table(recommend_materials(spark, data_dir), parsed)


def composition_outliers(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k held-out materials whose predicted composition is furthest from
    their actual one (sum of absolute fraction errors), with the element that
    contributes most; a report for spotting unusual or mislabelled records."""
    from pyspark.sql import Window

    pred = predict_composition(spark, data_dir).withColumn("err", F.abs(F.col("predicted") - F.col("actual")))
    per = pred.groupBy("id").agg(
        F.sum("err").alias("total_error"),
        F.max_by("element", F.struct("err", F.col("element"))).alias("worst_element"),
        F.max("err").alias("worst_error"),
    )
    order = [F.desc_nulls_last("total_error"), F.asc("id")]
    top = per.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "id", "total_error", "worst_element", "worst_error",
    )
