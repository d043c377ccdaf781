"""Crystal geometry: decoded structures, lattice descriptors and neighbors.

A structure is one row: its cell (three lattice vectors), periodicity and
an array of atoms. Per-structure quantities (lengths, angles, volume, mass)
are column expressions on that row and need no shuffle. Neighbor search is
a cell-list equi-join: atoms are hashed into spatial bins at least one
cutoff wide, periodic images are generated only for atoms near a cell
face, and atoms meet only atoms of adjacent bins, so no stage emits all
pairs of a structure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matspark.functions import vectors as V
from matspark.functions.blobs import decode_columns
from matspark.functions.lattice_params import PARAM_FIELDS, append_search_params
from matspark.operators.joins import bounded_collect, spread_by_id

DEFAULT_MULT = 1.1
DEFAULT_SKIN = 0.3
#: Structures whose atoms one task compares.
TASK_STRUCTURES = 10_000


def lookup_map(elements: DataFrame, value: str) -> Column:
    """A literal map from Z to an element property; the element table is a
    small fixed lookup, and larger tables are refused."""
    rows = bounded_collect(elements.select("Z", value), 1000, "elements")
    items = []
    for r in sorted(rows, key=lambda r: r["Z"]):
        items += [F.lit(int(r["Z"])), F.lit(r[value]).cast(_value_type(value))]
    if not items:
        return F.create_map().cast(f"map<int,{_value_type(value)}>")
    return F.create_map(*items)


def _value_type(value: str) -> str:
    return "string" if value == "symbol" else "double"


# ------------------------------------------------------------ well-formedness


def blob_problem(prefix: str = "") -> Column:
    """The first malformed blob of a systems row as a reason, NULL if none."""
    n = F.col(prefix + "natoms")
    return (
        F.when(n.isNull() | (n < 0), F.lit("natoms"))
        .when(F.col(prefix + "numbers").isNull() | (F.octet_length(prefix + "numbers") != 4 * n), F.lit("numbers_length"))
        .when(F.col(prefix + "positions").isNull() | (F.octet_length(prefix + "positions") != 24 * n), F.lit("positions_length"))
        .when(F.col(prefix + "cell").isNull() | (F.octet_length(prefix + "cell") != 72), F.lit("cell_length"))
        .when(F.col(prefix + "masses").isNotNull() & (F.octet_length(prefix + "masses") != 8 * n), F.lit("masses_length"))
    )


def split_well_formed(systems: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(well-formed rows, quarantine of (id, reason))."""
    tagged = systems.withColumn("_reason", blob_problem())
    good = tagged.where(F.col("_reason").isNull()).drop("_reason")
    bad = tagged.where(F.col("_reason").isNotNull()).select("id", F.col("_reason").alias("reason"))
    return good, bad


def decode_structures(systems: DataFrame, elements: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed structures of well-formed rows and the quarantine of the rest.

    Returns ``(structures, quarantine)``; ``structures`` has id, n_atoms,
    cell (3x3), pbc (three booleans) and atoms (Z, px, py, pz, mass) in
    stored order. The mass is the stored one when the record has masses,
    else the element's standard mass, else NULL.
    """
    good, bad = split_well_formed(systems)
    raw = good.select("id", "natoms", "pbc", "numbers", "positions", "cell", "masses")
    dec = decode_columns(raw, {"numbers": "int", "positions": "double", "cell": "double", "masses": "double"})
    mass_map = lookup_map(elements, "mass")
    n = F.col("natoms").cast("int")
    idx = F.sequence(F.lit(0), n - 1)

    def atom(i: Column) -> Column:
        z = F.col("numbers")[i]
        return F.struct(
            z.alias("Z"),
            F.col("positions")[i * 3].alias("px"),
            F.col("positions")[i * 3 + 1].alias("py"),
            F.col("positions")[i * 3 + 2].alias("pz"),
            F.when(F.col("masses").isNotNull(), F.col("masses")[i]).otherwise(F.element_at(mass_map, z)).alias("mass"),
        )

    atoms = F.when(n > 0, F.transform(idx, atom)).otherwise(
        F.array().cast("array<struct<Z:int,px:double,py:double,pz:double,mass:double>>")
    )
    c = F.col("cell")
    structures = dec.select(
        "id",
        n.alias("n_atoms"),
        F.array(F.slice(c, 1, 3), F.slice(c, 4, 3), F.slice(c, 7, 3)).alias("cell"),
        F.array(*[(F.col("pbc").bitwiseAND(b) != 0) for b in (1, 2, 4)]).alias("pbc"),
        atoms.alias("atoms"),
    )
    return structures, bad


def explode_atoms(structures: DataFrame, elements: DataFrame) -> DataFrame:
    """One row per atom with index, Z, symbol, position and mass."""
    symbol_map = lookup_map(elements, "symbol")
    a = structures.select("id", F.posexplode("atoms").alias("atom_idx", "a"))
    return a.select(
        "id",
        F.col("atom_idx").cast("int").alias("atom_idx"),
        F.col("a.Z").alias("Z"),
        F.element_at(symbol_map, F.col("a.Z")).alias("symbol"),
        F.col("a.px").alias("px"),
        F.col("a.py").alias("py"),
        F.col("a.pz").alias("pz"),
        F.col("a.mass").alias("mass"),
    )


# ------------------------------------------------------------ lattice


def cell_vectors(flat: Column) -> tuple[V.Vec, V.Vec, V.Vec]:
    return V.vec(flat, 0), V.vec(flat, 3), V.vec(flat, 6)


def lattice_columns(flat: Column) -> list[Column]:
    """a, b, c, alpha, beta, gamma and volume from a flat 9-value cell."""
    v1, v2, v3 = cell_vectors(flat)
    return [
        V.norm(v1).alias("a"),
        V.norm(v2).alias("b"),
        V.norm(v3).alias("c"),
        V.angle_degrees(v2, v3).alias("alpha"),
        V.angle_degrees(v1, v3).alias("beta"),
        V.angle_degrees(v1, v2).alias("gamma"),
        F.abs(V.det(v1, v2, v3)).alias("volume"),
    ]


def lattice_geometry(systems: DataFrame) -> DataFrame:
    """Lengths, angles and volume of every row whose cell blob has 72 bytes."""
    ok = systems.where(F.octet_length("cell") == 72).select("id", "cell")
    dec = decode_columns(ok, {"cell": "double"})
    return dec.select("id", *lattice_columns(F.col("cell")))


def total_mass(atoms: Column) -> Column:
    """Sum of the atoms' masses; NULL when any mass is unknown."""
    return F.aggregate(atoms, F.lit(0.0), lambda acc, a: acc + a["mass"])


def mass_and_count(structures: DataFrame) -> DataFrame:
    return structures.select(
        "id", total_mass(F.col("atoms")).alias("total_mass"), F.size("atoms").cast("long").alias("n_atoms")
    )


def compositions(structures: DataFrame, elements: DataFrame) -> DataFrame:
    """(id, n_atoms, composition): symbols by code point, each with its count in lowest terms.

    Structures without atoms or with an atom of no known element are left out.
    """
    symbols = F.transform("atoms", lambda a: F.element_at(lookup_map(elements, "symbol"), a["Z"]))
    named = structures.select("id", "n_atoms", F.explode(F.array(symbols)).alias("symbols"))
    named = named.where((F.size("symbols") > 0) & ~F.exists("symbols", lambda s: s.isNull()))
    count = lambda s: F.size(F.filter("symbols", lambda other: other == s))
    parts = F.transform(F.array_sort(F.array_distinct("symbols")), lambda s: F.struct(s.alias("symbol"), count(s).alias("n")))
    counted = named.select("id", "n_atoms", F.explode(F.array(parts)).alias("parts"))
    fewest = F.array_min(F.transform("parts", lambda p: p["n"]))
    divisor = F.array_max(F.filter(F.sequence(F.lit(1), fewest), lambda d: F.forall("parts", lambda p: p["n"] % d == 0)))
    whole = counted.withColumn("divisor", divisor)
    formula = F.array_join(F.transform("parts", lambda p: F.concat(p["symbol"], (p["n"] / F.col("divisor")).cast("int").cast("string"))), "")
    return whole.select("id", "n_atoms", formula.alias("composition"))


def rank_by_energy(phases: DataFrame) -> DataFrame:
    """Rank the phases (id, composition, energy_per_atom, place) of each composition, lowest energy first.

    ``place`` numbers all rows by composition, energy (missing last) and id, so
    a rank is the distance to the first row of its composition, and no task has
    to sort all phases of a common one.
    """
    energy = F.col("energy_per_atom")
    groups = phases.groupBy("composition").agg(F.count(F.lit(1)).alias("phases"), F.min(energy).alias("lowest"), F.min("place").alias("first"))
    return phases.join(groups, "composition").select(
        "id", "composition", "energy_per_atom", "phases",
        F.when(energy.isNotNull(), F.col("place") - F.col("first") + 1).cast("long").alias("position"),
        (energy - F.col("lowest")).alias("above_lowest"),
    )


def stored_differences(stored: DataFrame, structures: DataFrame, tolerance: float) -> DataFrame:
    """(source, id, quantity, stored, computed, relative_difference) where a stored
    ``volume``, ``mass`` or ``natoms`` is off by more than ``tolerance``."""
    computed = structure_lattice(structures).select("id", "volume").join(mass_and_count(structures), "id")
    computed = computed.select("id", F.array("volume", "total_mass", F.col("n_atoms").cast("double")).alias("computed"))
    values = stored.select("source", "id", F.array("volume", "mass", F.col("natoms").cast("double")).alias("stored"))
    names = F.array(F.lit("volume"), F.lit("mass"), F.lit("natoms"))
    rows = values.join(computed, "id").select("source", "id", F.inline(F.arrays_zip(names.alias("quantity"), "stored", "computed")))
    off = F.abs(F.col("stored") - F.col("computed"))
    relative = F.when(F.col("computed") != 0, off / F.abs("computed")).when(off == 0, 0.0).otherwise(float("inf"))
    known = F.col("stored").isNotNull() & ~F.isnan("stored") & F.col("computed").isNotNull() & ~F.isnan("computed")
    return rows.where(known).withColumn("relative_difference", relative).where(F.col("relative_difference") > tolerance)


def structure_lattice(structures: DataFrame) -> DataFrame:
    return structures.select("id", *lattice_columns(F.flatten("cell")))


def mass_density(structures: DataFrame) -> DataFrame:
    v1, v2, v3 = cell_vectors(F.flatten("cell"))
    vol = F.abs(V.det(v1, v2, v3))
    return structures.select("id", F.try_divide(total_mass(F.col("atoms")), vol).alias("density_amu_per_A3"))


def atom_cutoffs(atoms: DataFrame, elements: DataFrame, mult: float = DEFAULT_MULT) -> DataFrame:
    radius = lookup_map(elements, "covalent_radius")
    return atoms.select("id", "atom_idx", "Z", (F.lit(mult) * F.element_at(radius, F.col("Z"))).alias("cutoff"))


# ------------------------------------------------------------ neighbors


def neighbor_setup(structures: DataFrame, elements: DataFrame, mult: float, skin: float) -> DataFrame:
    """Per-structure search parameters and a skip reason (NULL when searchable).

    The parameters come from a vectorized NumPy helper over the cell; the
    radii and checks are column expressions.
    """
    radius = lookup_map(elements, "covalent_radius")
    flat = F.flatten("cell")
    s = structures.select(
        "id",
        "atoms",
        *[flat[k].alias(f"c{k}") for k in range(9)],
        *[F.col("pbc")[k].alias(f"p{k + 1}") for k in range(3)],
        F.transform("atoms", lambda a: F.element_at(radius, a["Z"])).alias("radii"),
    )
    v1 = (F.col("c0"), F.col("c1"), F.col("c2"))
    v2 = (F.col("c3"), F.col("c4"), F.col("c5"))
    v3 = (F.col("c6"), F.col("c7"), F.col("c8"))
    s = s.select(
        "*",
        (F.lit(mult) * 2.0 * F.array_max("radii") + 2.0 * skin).alias("maxcut"),
        F.exists("radii", lambda r: r.isNull()).alias("_no_radius"),
        (
            (F.col("p1") & (V.norm(v1) == 0)) | (F.col("p2") & (V.norm(v2) == 0)) | (F.col("p3") & (V.norm(v3) == 0))
        ).alias("_zero_axis"),
        F.exists(
            "atoms",
            lambda a: F.isnan(a["px"]) | F.isnan(a["py"]) | F.isnan(a["pz"])
            | (F.abs(a["px"]) == float("inf")) | (F.abs(a["py"]) == float("inf")) | (F.abs(a["pz"]) == float("inf")),
        ).alias("_bad_pos"),
    )
    # Parameters are appended batch by batch, the atoms passing through.
    out_schema = T.StructType(s.schema.fields + PARAM_FIELDS)
    s = s.mapInArrow(append_search_params, out_schema)
    degenerate = F.isnan("det") | (F.abs("det") < 1e-12) | F.isnan("h1") | F.isnan("h2") | F.isnan("h3")
    reason = (
        F.when(F.col("_no_radius"), F.lit("missing_radius"))
        .when(F.col("_zero_axis"), F.lit("zero_periodic_vector"))
        .when(F.col("_bad_pos"), F.lit("non_finite_position"))
        .when(degenerate, F.lit("degenerate_cell"))
    )
    return s.withColumn("skip_reason", reason)


def periodic_neighbors(
    structures: DataFrame, elements: DataFrame, mult: float = DEFAULT_MULT, skin: float = DEFAULT_SKIN
) -> tuple[DataFrame, DataFrame]:
    """Directed neighbor edges (i, j, n) with distances, and skipped structures.

    Edge when |p_j + n1 v1 + n2 v2 + n3 v3 - p_i| < mult (r_i + r_j) + 2 skin,
    except i = j with n = 0; n_k is 0 on non-periodic axes. Returns
    ``(edges, skipped)``; skipped structures have an atom without radius, a
    zero periodic vector, a non-finite position or a degenerate cell.
    """
    setup = neighbor_setup(structures, elements, mult, skin)
    skipped = setup.where(F.col("skip_reason").isNotNull()).select("id", F.col("skip_reason").alias("reason"))
    # Atoms meet only atoms of their own structure. Structures are dealt to tasks
    # before the atoms are repeated for the bins they probe, not afterwards.
    (ok,) = spread_by_id(setup.where(F.col("skip_reason").isNull()), rows=structures.count(), task_rows=TASK_STRUCTURES)
    keep = ["id", *[f"c{k}" for k in range(9)], "p1", "p2", "p3", "maxcut"] + [
        f"{p}{k}" for k in (1, 2, 3) for p in ("nb", "r")
    ] + [f"g{k}{a}" for k in (1, 2, 3) for a in "xyz"]
    atoms = ok.select(*keep, F.posexplode(F.arrays_zip("atoms", "radii")).alias("i", "az"))
    atoms = atoms.select(
        *keep,
        F.col("i").cast("int").alias("i"),
        F.col("az.atoms.px").alias("px"),
        F.col("az.atoms.py").alias("py"),
        F.col("az.atoms.pz").alias("pz"),
        F.col("az.radii").alias("r"),
    )
    p = (F.col("px"), F.col("py"), F.col("pz"))
    widen = F.col("maxcut") * (1.0 + 1e-9)
    cols = []
    for k in (1, 2, 3):
        f = V.dot(p, V.cols(f"g{k}"))
        s_k = F.when(F.col(f"p{k}"), F.floor(f)).otherwise(F.lit(0)).cast("long")
        frac = f - s_k
        nb = F.col(f"nb{k}")
        bin_p = F.least(F.greatest(F.floor(frac * nb), F.lit(0)), nb - 1)
        bin_np = F.floor(f / widen)
        cols += [s_k.alias(f"s{k}"), F.when(F.col(f"p{k}"), bin_p).otherwise(bin_np).cast("long").alias(f"bin{k}")]
    binned = atoms.select("*", *cols)

    # Home side: each atom probes the bins around its own, but only half of
    # them: a pair found at bin offset d is the mirror of the pair at -d, so
    # offsets are kept when lexicographically positive, and at offset 0 only
    # for i < j. Both directions of each found pair are then emitted.
    home = binned
    for k in (1, 2, 3):
        r = F.col(f"r{k}")
        home = home.withColumn(f"d{k}", F.explode(F.sequence(-r, r)))
    half = (F.col("d1") > 0) | ((F.col("d1") == 0) & ((F.col("d2") > 0) | ((F.col("d2") == 0) & (F.col("d3") >= 0))))
    home = home.where(half)
    home = home.select(
        "id",
        *[(F.col(f"bin{k}") + F.col(f"d{k}")).alias(f"e{k}") for k in (1, 2, 3)],
        ((F.col("d1") == 0) & (F.col("d2") == 0) & (F.col("d3") == 0)).alias("same_bin"),
        "i", "px", "py", "pz", "r", "s1", "s2", "s3", *[f"c{k}" for k in range(9)],
    )

    # Image side: atoms near a face are repeated into neighboring cells.
    img = binned
    for k in (1, 2, 3):
        nb, r, b = F.col(f"nb{k}"), F.col(f"r{k}"), F.col(f"bin{k}")
        lo = F.ceil((-r - b) / nb)
        hi = F.floor((nb - 1 + r - b) / nb)
        t = F.when(F.col(f"p{k}"), F.sequence(lo, hi)).otherwise(F.array(F.lit(0).cast("long")))
        img = img.withColumn(f"t{k}", F.explode(t))
        img = img.withColumn(f"e{k}", F.when(F.col(f"p{k}"), b + F.col(f"t{k}") * nb).otherwise(b))
    img = img.select(
        "id", "e1", "e2", "e3",
        F.col("i").alias("j"), F.col("px").alias("qx"), F.col("py").alias("qy"), F.col("pz").alias("qz"),
        F.col("r").alias("rj"), F.col("s1").alias("sj1"), F.col("s2").alias("sj2"), F.col("s3").alias("sj3"),
        "t1", "t2", "t3",
    )
    pairs = home.join(img, ["id", "e1", "e2", "e3"]).where(~F.col("same_bin") | (F.col("i") < F.col("j")))
    n1 = (F.col("t1") - F.col("sj1") + F.col("s1")).cast("int")
    n2 = (F.col("t2") - F.col("sj2") + F.col("s2")).cast("int")
    n3 = (F.col("t3") - F.col("sj3") + F.col("s3")).cast("int")
    pairs = pairs.select(
        "id", "i", "j", n1.alias("n1"), n2.alias("n2"), n3.alias("n3"),
        "px", "py", "pz", "qx", "qy", "qz", "r", "rj", *[f"c{k}" for k in range(9)],
    )
    v1 = (F.col("c0"), F.col("c1"), F.col("c2"))
    v2 = (F.col("c3"), F.col("c4"), F.col("c5"))
    v3 = (F.col("c6"), F.col("c7"), F.col("c8"))
    n = (F.col("n1"), F.col("n2"), F.col("n3"))
    p_i = (F.col("px"), F.col("py"), F.col("pz"))
    p_j = (F.col("qx"), F.col("qy"), F.col("qz"))

    def distance(a, b, sign):
        # |b + sign * n . cell - a|, evaluated in the rule's own order.
        shift = V.add(V.add(V.scale(v1, n[0] * sign), V.scale(v2, n[1] * sign)), V.scale(v3, n[2] * sign))
        return V.norm((b[0] + shift[0] - a[0], b[1] + shift[1] - a[1], b[2] + shift[2] - a[2]))

    cutoff = F.lit(mult) * (F.col("r") + F.col("rj")) + 2.0 * skin
    both = F.array(
        F.struct(
            F.col("i").alias("i"), F.col("j").alias("j"), F.col("n1").alias("n1"), F.col("n2").alias("n2"),
            F.col("n3").alias("n3"), distance(p_i, p_j, 1).alias("distance"),
        ),
        F.struct(
            F.col("j").alias("i"), F.col("i").alias("j"), (-F.col("n1")).alias("n1"), (-F.col("n2")).alias("n2"),
            (-F.col("n3")).alias("n3"), distance(p_j, p_i, -1).alias("distance"),
        ),
    )
    edges = pairs.select("id", cutoff.alias("_cut"), F.inline(both))
    edges = edges.where((F.col("distance") < F.col("_cut")) & ~self_image_cols())
    return edges.select("id", "i", "j", "n1", "n2", "n3", "distance"), skipped


def self_image_cols() -> Column:
    return (F.col("i") == F.col("j")) & (F.col("n1") == 0) & (F.col("n2") == 0) & (F.col("n3") == 0)


def coordination_numbers(atoms: DataFrame, edges: DataFrame, skipped: DataFrame) -> DataFrame:
    """Neighbors per atom; 0 for isolated atoms, NULL in skipped structures."""
    counts = edges.groupBy("id", F.col("i").alias("atom_idx")).agg(F.count(F.lit(1)).alias("_cn"))
    flagged = atoms.select("id", "atom_idx").join(skipped.select("id", F.lit(True).alias("_skip")), "id", "left")
    out = flagged.join(counts, ["id", "atom_idx"], "left")
    return out.select(
        "id",
        "atom_idx",
        F.when(F.col("_skip"), F.lit(None).cast("long")).otherwise(F.coalesce("_cn", F.lit(0))).cast("long").alias("cn"),
    )


def structural_descriptors(structures: DataFrame, edges: DataFrame, skipped: DataFrame) -> DataFrame:
    """Ten descriptors per structure: lattice lengths and angles, volume,
    density, mean coordination number and atom count.

    The mean coordination number is the structure's edge count over its atom
    count, so it needs one aggregation of edges by structure.
    """
    flat = F.flatten("cell")
    base = structures.select(
        "id",
        *lattice_columns(flat),
        total_mass(F.col("atoms")).alias("_mass"),
        F.size("atoms").cast("long").alias("n_atoms"),
    )
    per = edges.groupBy("id").agg(F.count(F.lit(1)).alias("_edges"))
    j = base.join(per, "id", "left").join(skipped.select("id", F.lit(True).alias("_skip")), "id", "left")
    cn_mean = F.when(F.col("_skip") | (F.col("n_atoms") == 0), F.lit(None).cast("double")).otherwise(
        F.coalesce(F.col("_edges"), F.lit(0)).cast("double") / F.col("n_atoms")
    )
    return j.select(
        "id", "a", "b", "c", "alpha", "beta", "gamma", "volume",
        F.try_divide(F.col("_mass"), F.col("volume")).alias("density_amu_per_A3"),
        cn_mean.alias("cn_mean"),
        "n_atoms",
    )


def consistency_checks(systems: DataFrame, species: DataFrame, elements: DataFrame) -> DataFrame:
    """Failed checks per record: stored values against values from the blobs.

    Checks: blob_length, volume, mass, degenerate_cell, pbc, species; one
    row per (id, check) that fails, with the stored and computed numbers.
    """
    null_d = F.lit(None).cast("double")
    entries = {"numbers": 4, "positions": 24, "masses": 8}
    reason = F.col("_reason")
    found = F.when(reason == "cell_length", F.octet_length("cell").cast("double"))
    for name, size in entries.items():
        found = found.when(reason == f"{name}_length", F.octet_length(name) / size)
    tagged = systems.withColumn("_reason", blob_problem())
    blob = tagged.where(F.col("_reason").isNotNull()).select(
        "id", F.lit("blob_length").alias("check"),
        F.when(reason == "cell_length", F.lit(72.0)).otherwise(F.col("natoms").cast("double")).alias("stored"), found.alias("computed"),
    )
    structures, _ = decode_structures(systems, elements)
    flat = F.flatten("cell")
    v1, v2, v3 = cell_vectors(flat)
    st = structures.select("id", V.det(v1, v2, v3).alias("_det"), total_mass(F.col("atoms")).alias("_mass"))
    st = st.join(systems.select("id", "volume", "mass", "pbc"), "id")

    def rel_diff(a: Column, b: Column) -> Column:
        return F.abs(a - b) > 1e-6 * F.greatest(F.abs(a), F.abs(b))

    vol = F.abs(F.col("_det"))
    vol_bad = F.col("volume").isNull() | vol.isNull() | F.isnan("volume") | rel_diff(F.col("volume"), vol)
    mass_bad = F.col("mass").isNull() | F.col("_mass").isNull() | F.isnan("mass") | rel_diff(F.col("mass"), F.col("_mass"))
    checks = F.array(
        F.struct(F.lit("volume").alias("check"), vol_bad.alias("bad"), F.col("volume").alias("stored"), vol.alias("computed")),
        F.struct(F.lit("mass").alias("check"), mass_bad.alias("bad"), F.col("mass").alias("stored"), F.col("_mass").alias("computed")),
        F.struct(F.lit("degenerate_cell").alias("check"), (F.col("_det") == 0).alias("bad"), null_d.alias("stored"), F.col("_det").alias("computed")),
        F.struct(F.lit("pbc").alias("check"), ((F.col("pbc") < 0) | (F.col("pbc") > 7)).alias("bad"), F.col("pbc").cast("double").alias("stored"), null_d.alias("computed")),
    )
    scalar = st.select("id", F.inline(checks)).where(F.coalesce(F.col("bad"), F.lit(True))).select("id", "check", "stored", "computed")
    # Species: atom counts per Z from the blobs against averaged composition rows.
    atoms = structures.select("id", F.explode(F.transform("atoms", lambda a: a["Z"])).alias("Z"))
    counted = atoms.groupBy("id", "Z").agg(F.count(F.lit(1)).cast("double").alias("computed"))
    stored = species.join(structures.select("id"), "id", "left_semi").groupBy("id", "Z").agg(F.avg("n").alias("stored"))
    both = counted.join(stored, ["id", "Z"], "full")
    bad = both.where(~F.col("stored").eqNullSafe(F.col("computed")))
    first = bad.groupBy("id").agg(F.min(F.struct("Z", "stored", "computed")).alias("_f"))
    spec = first.select("id", F.lit("species").alias("check"), F.col("_f.stored").alias("stored"), F.col("_f.computed").alias("computed"))
    return blob.unionByName(scalar).unionByName(spec)
