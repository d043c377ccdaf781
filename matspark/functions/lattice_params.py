"""Per-structure neighbor-search parameters, computed on NumPy batches.

For each structure: a basis equal to the lattice vectors on periodic axes
and completed with unit normals elsewhere, its reciprocal vectors (rows of
the inverse, so that fractional coordinates are dot products), the
spacing of lattice planes, the number of spatial bins per axis (each at
least one cutoff wide) and how many bins a cutoff can reach. The arithmetic
is a handful of 3x3 operations, vectorized over a batch of structures.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql.types import DoubleType, LongType, StructField

PARAM_SCHEMA = (
    "id long, det double, "
    + ", ".join(f"g{k}{a} double" for k in (1, 2, 3) for a in "xyz")
    + ", "
    + ", ".join(f"h{k} double, nb{k} long, r{k} long" for k in (1, 2, 3))
)


def _unit(v: np.ndarray) -> np.ndarray:
    n = np.linalg.norm(v, axis=-1, keepdims=True)
    with np.errstate(invalid="ignore", divide="ignore"):
        return v / n


def completed_basis(cells: np.ndarray, pbc: np.ndarray) -> np.ndarray:
    """(n, 3, 3) cells and (n, 3) periodic flags to (n, 3, 3) bases."""
    basis = cells.astype(float).copy()
    count = pbc.sum(axis=1)
    eye = np.eye(3)
    # Two periodic axes: the third vector is the unit normal of the two.
    for k in range(3):
        l, m = (k + 1) % 3, (k + 2) % 3
        sel = (count == 2) & ~pbc[:, k]
        if sel.any():
            basis[sel, k] = _unit(np.cross(cells[sel, l], cells[sel, m]))
    # One periodic axis: two unit vectors perpendicular to it.
    for k in range(3):
        sel = (count == 1) & pbc[:, k]
        if sel.any():
            v = cells[sel, k]
            helper = eye[np.argmin(np.abs(v), axis=1)]
            n1 = _unit(np.cross(v, helper))
            n2 = _unit(np.cross(v, n1))
            others = [a for a in range(3) if a != k]
            basis[sel, others[0]] = n1
            basis[sel, others[1]] = n2
    basis[count == 0] = eye
    return basis


def search_params(pdf: pd.DataFrame) -> pd.DataFrame:
    """Parameters for rows with columns id, c0..c8, p1..p3, maxcut."""
    n = len(pdf)
    cells = pdf[[f"c{k}" for k in range(9)]].to_numpy(dtype=float).reshape(n, 3, 3)
    pbc = pdf[["p1", "p2", "p3"]].to_numpy(dtype=bool)
    maxcut = pdf["maxcut"].to_numpy(dtype=float) * (1.0 + 1e-9)
    b = completed_basis(cells, pbc)
    x = np.stack([np.cross(b[:, 1], b[:, 2]), np.cross(b[:, 2], b[:, 0]), np.cross(b[:, 0], b[:, 1])], axis=1)
    det = np.einsum("ij,ij->i", b[:, 0], x[:, 0])
    out = {"id": pdf["id"].to_numpy()}
    out["det"] = det
    with np.errstate(invalid="ignore", divide="ignore"):
        g = x / det[:, None, None]
        h = np.abs(det)[:, None] / np.linalg.norm(x, axis=2)
    ok = np.isfinite(h).all(axis=1) & np.isfinite(g).reshape(n, 9).all(axis=1) & (np.abs(det) > 1e-12) & np.isfinite(maxcut)
    for k in range(3):
        for a, name in enumerate("xyz"):
            out[f"g{k + 1}{name}"] = np.where(ok, g[:, k, a], np.nan)
    for k in range(3):
        hk = np.where(ok, h[:, k], 1.0)
        with np.errstate(invalid="ignore", divide="ignore"):
            nb = np.where(pbc[:, k], np.maximum(1, np.floor(hk / maxcut)), 1)
            reach = np.where(pbc[:, k], np.ceil(maxcut * nb / hk), 1)
        nb = np.where(ok, nb, 1)
        reach = np.where(ok & np.isfinite(reach), reach, 1)
        out[f"h{k + 1}"] = np.where(ok, h[:, k], np.nan)
        out[f"nb{k + 1}"] = nb.astype(np.int64)
        out[f"r{k + 1}"] = reach.astype(np.int64)
    cols = ["id", "det"] + [f"g{k}{a}" for k in (1, 2, 3) for a in "xyz"] + [
        c for k in (1, 2, 3) for c in (f"h{k}", f"nb{k}", f"r{k}")
    ]
    return pd.DataFrame(out)[cols]


PARAM_COLUMNS = PARAM_SCHEMA.split(", ")[1:]

PARAM_FIELDS = [
    StructField(c.split()[0], DoubleType() if c.split()[1] == "double" else LongType()) for c in PARAM_COLUMNS
]


def append_search_params(batches):
    """Arrow batches of structure rows with the parameters appended.

    Reads the cell and periodicity columns as NumPy arrays and passes every
    other column (atoms included) through unchanged.
    """
    import pyarrow as pa

    names = [c.split()[0] for c in PARAM_COLUMNS]
    for b in batches:
        cols = ["id"] + [f"c{k}" for k in range(9)] + ["p1", "p2", "p3", "maxcut"]
        pdf = pd.DataFrame({c: b.column(c).to_numpy(zero_copy_only=False) for c in cols})
        pdf["maxcut"] = pdf["maxcut"].fillna(0.0)
        for c in ("p1", "p2", "p3"):
            pdf[c] = pdf[c].fillna(False).astype(bool)
        out = search_params(pdf)
        arrays = list(b.columns) + [pa.array(out[n].to_numpy()) for n in names]
        yield pa.RecordBatch.from_arrays(arrays, names=list(b.schema.names) + names)
