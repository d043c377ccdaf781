"""Decoding packed little-endian arrays stored in binary columns.

Spark has no built-in that reinterprets bytes as float64, so decoding runs
in ``mapInArrow``: each Arrow batch's binary buffer is viewed as one NumPy
array and re-wrapped as a list column, without a Python loop over rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

_NP = {"double": np.dtype("<f8"), "int": np.dtype("<i4")}
_PA = {"double": pa.float64(), "int": pa.int32()}
_SPARK = {"double": T.DoubleType(), "int": T.IntegerType()}


def decode_binary_array(arr: pa.Array, kind: str) -> pa.Array:
    """A binary Arrow array of packed values to a list array of numbers.

    Every non-null blob's length must be a multiple of the item size.
    """
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    dtype = _NP[kind]
    size = dtype.itemsize
    n = len(arr)
    large = pa.types.is_large_binary(arr.type)
    off_dtype = np.int64 if large else np.int32
    bufs = arr.buffers()
    offsets = np.frombuffer(bufs[1], dtype=off_dtype)[arr.offset : arr.offset + n + 1]
    start, end = int(offsets[0]), int(offsets[-1])
    data = np.frombuffer(bufs[2], dtype=np.uint8)[start:end] if bufs[2] is not None else np.zeros(0, np.uint8)
    if data.size % size:
        raise ValueError("blob length is not a multiple of the item size")
    values = data.view(dtype).astype(dtype.newbyteorder("="), copy=False)
    new_offsets = ((offsets - start) // size).astype(np.int32)
    mask = arr.is_null()
    return pa.ListArray.from_arrays(pa.array(new_offsets, pa.int32()), pa.array(values, _PA[kind]), mask=mask)


def decode_columns(df: DataFrame, specs: dict[str, str]) -> DataFrame:
    """Replace binary columns by decoded arrays; ``specs`` maps column to
    'double' or 'int'. Other columns pass through unchanged."""
    out_fields = []
    for f in df.schema.fields:
        if f.name in specs:
            out_fields.append(T.StructField(f.name, T.ArrayType(_SPARK[specs[f.name]]), True))
        else:
            out_fields.append(f)
    out_schema = T.StructType(out_fields)
    names = [f.name for f in df.schema.fields]

    def run(batches):
        for b in batches:
            cols = []
            for name in names:
                c = b.column(name)
                cols.append(decode_binary_array(c, specs[name]) if name in specs else c)
            yield pa.RecordBatch.from_arrays(cols, names=names)

    return df.mapInArrow(run, out_schema)
