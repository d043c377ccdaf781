"""3-vector arithmetic on Spark columns, for lattice geometry.

A vector is a tuple of three numeric Columns; everything stays a JVM
expression inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

Vec = tuple[Column, Column, Column]


def vec(arr: Column, start: int) -> Vec:
    return (arr[start], arr[start + 1], arr[start + 2])


def dot(u: Vec, v: Vec) -> Column:
    return u[0] * v[0] + u[1] * v[1] + u[2] * v[2]


def cross(u: Vec, v: Vec) -> Vec:
    return (
        u[1] * v[2] - u[2] * v[1],
        u[2] * v[0] - u[0] * v[2],
        u[0] * v[1] - u[1] * v[0],
    )


def norm(u: Vec) -> Column:
    return F.sqrt(dot(u, u))


def scale(u: Vec, s: Column | float) -> Vec:
    return (u[0] * s, u[1] * s, u[2] * s)


def add(u: Vec, v: Vec) -> Vec:
    return (u[0] + v[0], u[1] + v[1], u[2] + v[2])


def unit(u: Vec) -> Vec:
    n = norm(u)
    return (u[0] / n, u[1] / n, u[2] / n)


def det(u: Vec, v: Vec, w: Vec) -> Column:
    return dot(u, cross(v, w))


def angle_degrees(u: Vec, v: Vec) -> Column:
    """Angle in degrees from the clamped normalized dot product; NULL when
    either vector has length 0."""
    nu, nv = norm(u), norm(v)
    cosv = F.least(F.greatest(dot(u, v) / (nu * nv), F.lit(-1.0)), F.lit(1.0))
    return F.when((nu == 0) | (nv == 0), F.lit(None).cast("double")).otherwise(F.degrees(F.acos(cosv)))


def cols(prefix: str) -> Vec:
    return (F.col(prefix + "x"), F.col(prefix + "y"), F.col(prefix + "z"))
