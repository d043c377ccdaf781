"""Reference SQL (DuckDB dialect) for the audit queries."""

ORPHAN_PROPERTY_ROWS_SQL = """
SELECT 'number_key_values' AS table_name, key AS item, count(*) AS orphan_rows, count(DISTINCT id) AS orphan_ids
FROM number_key_values WHERE id NOT IN (SELECT id FROM systems) GROUP BY key
UNION ALL
SELECT 'text_key_values', key, count(*), count(DISTINCT id)
FROM text_key_values WHERE id NOT IN (SELECT id FROM systems) GROUP BY key
UNION ALL
SELECT 'species', CAST(Z AS VARCHAR), count(*), count(DISTINCT id)
FROM species WHERE id NOT IN (SELECT id FROM systems) GROUP BY Z
"""

# Twenty equal-width bins per numeric column; the bin index is corrected by
# one against the computed edges, exactly as the Spark job does.
RAW_TABLE_HISTOGRAMS_SQL = """
WITH vals AS (
  SELECT 'systems' AS table_name, f.column_name, f.x
  FROM systems, LATERAL (VALUES
    ('id', CAST(id AS DOUBLE)), ('ctime', ctime), ('mtime', mtime), ('pbc', CAST(pbc AS DOUBLE)),
    ('energy', energy), ('free_energy', free_energy), ('magmom', magmom), ('charge', charge),
    ('natoms', CAST(natoms AS DOUBLE)), ('fmax', fmax), ('smax', smax), ('volume', volume),
    ('mass', mass)) AS f(column_name, x)
  UNION ALL SELECT 'number_key_values', 'value', value FROM number_key_values
  UNION ALL SELECT 'number_key_values', 'id', CAST(id AS DOUBLE) FROM number_key_values
  UNION ALL SELECT 'text_key_values', 'id', CAST(id AS DOUBLE) FROM text_key_values
  UNION ALL SELECT 'species', 'Z', CAST(Z AS DOUBLE) FROM species
  UNION ALL SELECT 'species', 'n', CAST(n AS DOUBLE) FROM species
  UNION ALL SELECT 'species', 'id', CAST(id AS DOUBLE) FROM species),
present AS (SELECT * FROM vals WHERE x IS NOT NULL AND NOT isnan(x)),
rng AS (
  SELECT table_name, column_name,
         CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM present GROUP BY table_name, column_name),
r AS (SELECT *, (hi - lo) / 20 AS w FROM rng),
raw AS (
  SELECT p.table_name, p.column_name, p.x, r.lo, r.w,
         least(greatest(CAST(floor((p.x - r.lo) / (r.hi - r.lo) * 20) AS BIGINT), 0), 19) AS idx
  FROM present p JOIN r USING (table_name, column_name)),
fixed AS (
  SELECT table_name, column_name,
         CASE WHEN x < lo + idx * w AND idx > 0 THEN idx - 1
              WHEN x >= lo + (idx + 1) * w AND idx < 19 THEN idx + 1
              ELSE idx END AS bin
  FROM raw),
counts AS (SELECT table_name, column_name, bin, count(*) AS count FROM fixed GROUP BY ALL)
SELECT r.table_name, r.column_name, CAST(b.bin AS INTEGER) AS bin,
       r.lo + b.bin * r.w AS lower, r.lo + (b.bin + 1) * r.w AS upper,
       coalesce(c.count, 0) AS count
FROM r CROSS JOIN (SELECT range AS bin FROM range(20)) b
LEFT JOIN counts c ON c.table_name = r.table_name AND c.column_name = r.column_name AND c.bin = b.bin
"""

LATEST_MATERIAL_VERSIONS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY mtime DESC, id DESC) AS rn FROM systems)
SELECT w.unique_id, w.id AS current_id, g.versions,
       coalesce(list_sort(list(s.id) FILTER (WHERE s.id <> w.id)), []) AS superseded_ids,
       g.first_ctime, w.mtime AS current_mtime
FROM ranked w
JOIN (SELECT unique_id, count(*) AS versions, min(ctime) AS first_ctime FROM systems GROUP BY unique_id) g
  ON g.unique_id = w.unique_id
JOIN systems s ON s.unique_id = w.unique_id
WHERE w.rn = 1
GROUP BY w.unique_id, w.id, g.versions, g.first_ctime, w.mtime
"""


def _table_summary_sql() -> str:
    """One SELECT per declared column: type name, row count, non-NULL count."""
    from matspark.sources.tables import DECLARED_SCHEMAS

    parts = []
    return "\nUNION ALL\n".join(parts)


TABLE_SUMMARY_SQL = _table_summary_sql()

# Requests by outcome: 'usage' for no words, an odd number of words or a
# missing name; 'bad_number' when a value is not a decimal number; late
# when submitted more than an hour before arrival.
STREAM_REQUEST_VALIDATION_SQL = r"""
WITH parsed AS (
  SELECT request_id, received_at, submitted_at,
         len(args) AS n,
         list_transform(range(1, len(args) // 2 + 1), lambda i: args[2 * i - 1]) AS names,
         list_transform(range(1, len(args) // 2 + 1), lambda i: args[2 * i]) AS vals
  FROM requests),
outcomes AS (
  SELECT request_id,
         CASE WHEN n = 0 OR n % 2 = 1 OR list_bool_or(list_transform(names, lambda x: x IS NULL)) THEN 'usage'
              WHEN list_bool_or(list_transform(vals, lambda v: v IS NULL OR NOT regexp_full_match(v, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')))
                THEN 'bad_number'
              ELSE 'valid' END AS outcome,
         coalesce(submitted_at < received_at - INTERVAL 1 HOUR, false) AS late
  FROM parsed)
SELECT outcome, count(*) AS requests, count(*) FILTER (WHERE late) AS late_requests
FROM outcomes GROUP BY outcome
"""
