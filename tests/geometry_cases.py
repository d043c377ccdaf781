"""Structures with known neighbor counts and a brute-force neighbor search."""

import itertools
import math

import numpy as np

ELEMENTS = [(1, "H", 1.008, 0.31), (6, "C", 12.011, 0.76), (8, "O", 15.999, 0.66), (16, "S", 32.06, 1.05), (42, "Mo", 95.95, 1.54)]
RADIUS = {z: r for z, _, _, r in ELEMENTS}
ELEMENTS_SCHEMA = "Z int, symbol string, mass double, covalent_radius double"
SYSTEMS_SCHEMA = "id long, numbers binary, positions binary, cell binary, pbc int, masses binary, natoms long"


def hex_cell(a, c=20.0):
    return [[a, 0, 0], [-a / 2, a * math.sqrt(3) / 2, 0], [0, 0, c]]


def row(i, cell, zs, pos, pbc=3, masses=None):
    return (
        i,
        np.array(zs, "<i4").tobytes(),
        np.array(pos, "<f8").tobytes(),
        np.array(cell, "<f8").tobytes(),
        pbc,
        None if masses is None else np.array(masses, "<f8").tobytes(),
        len(zs),
    )


def known_rows():
    a, m = 2.46, 3.18
    return [
        row(1, hex_cell(a), [6, 6], [[0, 0, 10], [0, a / math.sqrt(3), 10]]),
        row(2, hex_cell(m), [42, 16, 16], [[0, 0, 10], [0, m / math.sqrt(3), 11.56], [0, m / math.sqrt(3), 8.44]]),
        row(3, [[2, 0, 0], [0, 2, 0], [0, 0, 20]], [6], [[0, 0, 10]]),
        row(4, [[10, 0, 0], [0, 10, 0], [0, 0, 20]], [1], [[0, 0, 10]]),
    ]


KNOWN_CN = {1: [3, 3], 2: [12, 3, 3], 3: [4], 4: [0]}
KNOWN_VOLUME = {1: 104.816787, 2: 175.151906, 3: 80.0, 4: 2000.0}


def random_rows(seed=0, n=25):
    rnd = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        pbc = int(rnd.choice([3, 3, 3, 7, 1, 0, 5]))
        cell = np.diag(rnd.uniform(1.5, 5.0, 3))
        cell[1, 0] = rnd.uniform(-1, 1)
        cell[2, :2] = rnd.uniform(-0.5, 0.5, 2) if pbc == 7 else 0
        if pbc == 3:
            cell[2] = [0, 0, rnd.uniform(8, 20)]
        k = int(rnd.integers(1, 9))
        zs = rnd.choice([1, 6, 8, 16, 42], k).tolist()
        frac = rnd.uniform(-1.5, 2.5, (k, 3))
        pos = frac @ cell
        rows.append(row(100 + i, cell.tolist(), zs, pos.tolist(), pbc))
    return rows


def brute_edges(rows, mult=1.1, skin=0.3, reach=5):
    out = set()
    for rid, nb, pb, cb, pbc, _, n in rows:
        zs = np.frombuffer(nb, "<i4")
        pos = np.frombuffer(pb, "<f8").reshape(-1, 3)
        cell = np.frombuffer(cb, "<f8").reshape(3, 3)
        ranges = [range(-reach, reach + 1) if pbc & b else range(0, 1) for b in (1, 2, 4)]
        for i, j in itertools.product(range(n), range(n)):
            cut = mult * (RADIUS[int(zs[i])] + RADIUS[int(zs[j])]) + 2 * skin
            for off in itertools.product(*ranges):
                if i == j and off == (0, 0, 0):
                    continue
                d = np.linalg.norm(pos[j] + np.array(off) @ cell - pos[i])
                if d < cut:
                    out.add((rid, i, j) + tuple(int(o) for o in off))
    return out
