"""DuckDB evaluation of reference SQL over a folder of raw tables."""

import math

import duckdb

TABLES = ("systems", "number_key_values", "text_key_values", "species", "elements", "requests")


def run_sql(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v + 0.0, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same(spark_df, data_dir: str, sql: str):
    cols, want = run_sql(data_dir, sql)
    got = spark_df.select(*cols).collect()
    g, w = normalized(got), normalized(want)
    assert len(g) == len(w), f"{len(g)} rows from Spark, {len(w)} from SQL"
    diff = [(a, b) for a, b in zip(g, w) if a != b]
    assert not diff, f"first differences: {diff[:3]}"
