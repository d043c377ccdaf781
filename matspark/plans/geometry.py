"""Geometry jobs: structures, atoms, lattice, mass, neighbors, descriptors."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matspark.functions.columns import nan_to_null
from matspark.operators import geometry
from matspark.plans.store import exists, joined_in_place, numbered, stage_dir, write_parquet
from matspark.plans.versions import latest_versions
from matspark.sources.tables import Tables


@dataclass
class Structures:
    table: DataFrame
    quarantine: DataFrame
    path: str


def structures(spark: SparkSession, data_dir: str, reuse: bool = True) -> Structures:
    """Decoded structures of an input folder, written once, with quarantine."""
    base = stage_dir(spark, data_dir, "structures")
    if not (reuse and exists(spark, base + "/table/_SUCCESS") and exists(spark, base + "/quarantine/_SUCCESS")):
        t = Tables(spark, data_dir)
        st, bad = geometry.decode_structures(t.systems, t.elements)
        write_parquet(st, base + "/table")
        write_parquet(bad, base + "/quarantine")
    return Structures(spark.read.parquet(base + "/table"), spark.read.parquet(base + "/quarantine"), base + "/table")


@dataclass
class Neighbors:
    edges: DataFrame
    skipped: DataFrame


def neighbors(spark: SparkSession, data_dir: str, mult: float = geometry.DEFAULT_MULT, skin: float = geometry.DEFAULT_SKIN, reuse: bool = True) -> Neighbors:
    """Periodic neighbor edges, written once per input and parameters."""
    base = stage_dir(spark, data_dir, f"neighbors_m{mult}_s{skin}")
    if not (reuse and exists(spark, base + "/edges/_SUCCESS") and exists(spark, base + "/skipped/_SUCCESS")):
        st = structures(spark, data_dir)
        elements = Tables(spark, data_dir).elements
        edges, skipped = geometry.periodic_neighbors(st.table, elements, mult, skin)
        write_parquet(skipped, base + "/skipped")
        with joined_in_place(spark):
            write_parquet(edges, base + "/edges")
    return Neighbors(spark.read.parquet(base + "/edges"), spark.read.parquet(base + "/skipped"))


def descriptors(spark: SparkSession, data_dir: str, reuse: bool = True) -> DataFrame:
    """The structural descriptor table, written once per input."""
    base = stage_dir(spark, data_dir, "structural_descriptors")
    if not (reuse and exists(spark, base + "/table/_SUCCESS")):
        st = structures(spark, data_dir)
        nb = neighbors(spark, data_dir)
        write_parquet(geometry.structural_descriptors(st.table, nb.edges, nb.skipped), base + "/table")
        write_parquet(st.quarantine, base + "/quarantine")
    return spark.read.parquet(base + "/table")


# ---------------------------------------------------------------- queries


def decode_structures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed structures of well-formed records; malformed ones quarantined."""
    return structures(spark, data_dir).table


def explode_atoms(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per atom of every well-formed structure."""
    st = structures(spark, data_dir)
    return geometry.explode_atoms(st.table, Tables(spark, data_dir).elements)


def lattice_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lattice lengths, angles and volume of every record with a whole cell."""
    return geometry.lattice_geometry(Tables(spark, data_dir).systems)


def mass_and_atom_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total mass and atom count per well-formed structure."""
    return geometry.mass_and_count(structures(spark, data_dir).table)


def mass_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mass over whole-cell volume, amu per cubic angstrom."""
    return geometry.mass_density(structures(spark, data_dir).table)


def atom_cutoffs(spark: SparkSession, data_dir: str, mult: float = geometry.DEFAULT_MULT) -> DataFrame:
    """Covalent radius times ``mult`` per atom."""
    t = Tables(spark, data_dir)
    return geometry.atom_cutoffs(explode_atoms(spark, data_dir), t.elements, mult)


def periodic_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directed neighbor edges with periodic image offsets and distances."""
    return neighbors(spark, data_dir).edges


def coordination_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbors per atom; isolated atoms 0, skipped structures NULL."""
    nb = neighbors(spark, data_dir)
    return geometry.coordination_numbers(explode_atoms(spark, data_dir), nb.edges, nb.skipped)


def structural_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten-number descriptor row per well-formed material."""
    return descriptors(spark, data_dir)


def structure_consistency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose stored atom count, volume, mass, periodicity or
    composition disagree with their blobs, one row per failed check."""
    t = Tables(spark, data_dir)
    return geometry.consistency_checks(t.systems, t.species, t.elements)


def rank_polymorphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phases of each composition by energy per atom, to find the most stable
    one and its close competitors. Only the current record of a material counts."""
    t = Tables(spark, data_dir)
    current = latest_versions(t.systems).select(F.col("current_id").alias("id"))
    energies = t.systems.select("id", "energy").join(current, "id", "left_semi")
    named = geometry.compositions(structures(spark, data_dir).table, t.elements)
    per_atom = nan_to_null("energy") / F.col("n_atoms")
    phases = named.join(energies, "id").select("id", "composition", per_atom.alias("energy_per_atom"))
    order = ["composition", F.asc_nulls_last("energy_per_atom"), "id"]
    return geometry.rank_by_energy(numbered(phases, order, "place", stage_dir(spark, data_dir, "polymorphs")))


def stored_descriptor_drift(spark: SparkSession, data_dir: str, tolerance: float = 1e-6) -> DataFrame:
    """Stored volumes, masses and atom counts that disagree with the structure, worst first."""
    t = Tables(spark, data_dir)
    values = lambda df, source: df.select(F.lit(source).alias("source"), "id", "volume", "mass", "natoms")
    stored = values(t.systems, "systems").unionByName(values(t.scalar_catalog, "catalog"))
    found = geometry.stored_differences(stored, structures(spark, data_dir).table, tolerance)
    order = [F.desc(F.round("relative_difference", 9)), F.asc("id"), F.asc("source"), F.asc("quantity")]
    ranked = numbered(found, order, "rank", stage_dir(spark, data_dir, f"descriptor_drift_{tolerance}"))
    return ranked.select("rank", "source", "id", "quantity", "stored", "computed", "relative_difference")
