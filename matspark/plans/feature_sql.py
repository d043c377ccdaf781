"""Reference SQL (DuckDB dialect) for the feature-table queries.

Each constant states, over the raw tables registered as views under their
own names, what the query of the same name returns; the tests compare the
Spark jobs with them.
"""

# The wide table in cell form: record scalars, resolved numeric and text
# pairs of known materials (one distinct present value, else NULL) and
# averaged element counts (0 when absent, NULL without any composition).
FEATURE_CELLS_CTE = """
sys AS (SELECT id FROM systems),
nkv AS (
  SELECT id, key, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM number_key_values WHERE id IN (SELECT id FROM systems)),
npairs AS (
  SELECT id, key, count(*) AS rows, count(DISTINCT value) AS nd,
         CASE WHEN count(DISTINCT value) = 1 THEN min(value) END AS value
  FROM nkv GROUP BY id, key),
nkeys AS (SELECT DISTINCT key FROM number_key_values),
ncells AS (
  SELECT s.id, k.key, p.value FROM sys s CROSS JOIN nkeys k
  LEFT JOIN npairs p ON p.id = s.id AND p.key = k.key),
tkv AS (SELECT id, key, value FROM text_key_values WHERE id IN (SELECT id FROM systems)),
tpairs AS (
  SELECT id, key, count(*) AS rows, count(DISTINCT value) AS nd,
         CASE WHEN count(DISTINCT value) = 1 THEN min(value) END AS value
  FROM tkv GROUP BY id, key),
tkeys AS (SELECT DISTINCT key FROM text_key_values),
tcells AS (
  SELECT s.id, k.key, p.value FROM sys s CROSS JOIN tkeys k
  LEFT JOIN tpairs p ON p.id = s.id AND p.key = k.key),
mapped AS (SELECT sp.id, e.symbol, sp.n FROM species sp JOIN elements e ON e.Z = sp.Z),
ecounts AS (SELECT id, symbol, avg(n) AS cnt FROM mapped GROUP BY id, symbol),
esyms AS (SELECT DISTINCT symbol FROM mapped),
eids AS (SELECT DISTINCT id FROM mapped),
ecells AS (
  SELECT s.id, y.symbol,
         CASE WHEN s.id IN (SELECT id FROM eids) THEN coalesce(c.cnt, 0.0) END AS count
  FROM sys s CROSS JOIN esyms y LEFT JOIN ecounts c ON c.id = s.id AND c.symbol = y.symbol),
syscells AS (
  SELECT id, f.feature, f.v
  FROM systems, LATERAL (VALUES
    ('ctime', ctime), ('mtime', mtime), ('pbc', CAST(pbc AS DOUBLE)), ('energy', energy),
    ('free_energy', free_energy), ('magmom', magmom), ('charge', charge),
    ('natoms', CAST(natoms AS DOUBLE)), ('fmax', fmax), ('smax', smax), ('volume', volume),
    ('mass', mass)) AS f(feature, v)),
cells AS (
  SELECT id, 'system' AS source, feature, CASE WHEN isnan(v) THEN NULL ELSE v END AS num_value,
         CAST(NULL AS VARCHAR) AS text_value FROM syscells
  UNION ALL SELECT id, 'number', key, value, NULL FROM ncells
  UNION ALL SELECT id, 'text', key, NULL, value FROM tcells
  UNION ALL SELECT id, 'element', symbol, count, NULL FROM ecells)
"""

BUILD_FULL_FEATURES_SQL = "WITH " + FEATURE_CELLS_CTE + """
SELECT id, source, feature, num_value, text_value FROM cells
"""

PIVOT_NUMERIC_PROPERTIES_SQL = "WITH " + FEATURE_CELLS_CTE + """
SELECT id, key, value FROM ncells
"""

PIVOT_TEXT_PROPERTIES_SQL = "WITH " + FEATURE_CELLS_CTE + """
SELECT id, key, value FROM tcells
"""

PIVOT_COMPOSITION_SQL = "WITH " + FEATURE_CELLS_CTE + """
SELECT id, symbol, count FROM ecells
"""

COMPOSITION_FRACTIONS_SQL = "WITH " + FEATURE_CELLS_CTE + """
, filled AS (SELECT id, symbol, coalesce(count, 0.0) AS count FROM ecells),
totals AS (SELECT id, sum(count) AS total FROM filled GROUP BY id)
SELECT f.id, f.symbol, CASE WHEN t.total = 0 THEN 0.0 ELSE f.count / t.total END AS fraction
FROM filled f JOIN totals t ON t.id = f.id
"""

MAP_ELEMENTS_SQL = """
SELECT s.id, s.Z, s.n, e.symbol, e.mass, e.covalent_radius
FROM species s LEFT JOIN elements e ON e.Z = s.Z
"""

MISSING_FRACTIONS_SQL = "WITH " + FEATURE_CELLS_CTE + """
SELECT source, feature,
       count(*) FILTER (WHERE num_value IS NULL AND text_value IS NULL) AS missing,
       count(*) AS total,
       CAST(count(*) FILTER (WHERE num_value IS NULL AND text_value IS NULL) AS DOUBLE) / count(*) AS fraction
FROM cells GROUP BY source, feature
"""

TOP_MISSING_FEATURES_SQL = "WITH " + FEATURE_CELLS_CTE + """
, mf AS (
  SELECT source, feature,
         CAST(count(*) FILTER (WHERE num_value IS NULL AND text_value IS NULL) AS DOUBLE) / count(*) AS fraction
  FROM cells GROUP BY source, feature)
SELECT CAST(row_number() OVER (ORDER BY fraction DESC, feature, source) AS INTEGER) AS rank,
       source, feature, fraction * 100.0 AS percent
FROM mf ORDER BY fraction DESC, feature, source LIMIT 10
"""

DROP_SPARSE_COLUMNS_SQL = "WITH " + FEATURE_CELLS_CTE + """
, mf AS (
  SELECT source, feature,
         CAST(count(*) FILTER (WHERE num_value IS NULL AND text_value IS NULL) AS DOUBLE) / count(*) AS fraction
  FROM cells GROUP BY source, feature)
SELECT source, feature, fraction, fraction > 0.5 AS dropped FROM mf
"""

# Kept numeric features (missing in at most half of the materials) and the
# exact median of their present values: the middle one, or the mean of the two.
KEPT_MEDIANS_CTE = FEATURE_CELLS_CTE + """
, mf AS (
  SELECT source, feature,
         CAST(count(*) FILTER (WHERE num_value IS NULL AND text_value IS NULL) AS DOUBLE) / count(*) AS fraction
  FROM cells GROUP BY source, feature),
kept AS (SELECT source, feature FROM mf WHERE fraction <= 0.5 AND source IN ('system', 'number', 'element')),
vals AS (
  SELECT c.source, c.feature, c.num_value AS x,
         row_number() OVER (PARTITION BY c.source, c.feature ORDER BY c.num_value) - 1 AS pos,
         count(*) OVER (PARTITION BY c.source, c.feature) AS n
  FROM cells c JOIN kept k ON k.source = c.source AND k.feature = c.feature
  WHERE c.num_value IS NOT NULL),
med AS (
  SELECT source, feature, max(n) AS present,
         (max(x) FILTER (WHERE pos = (n - 1) // 2) + max(x) FILTER (WHERE pos = n // 2)) / 2 AS median
  FROM vals GROUP BY source, feature)
"""

COLUMN_MEDIANS_SQL = "WITH " + KEPT_MEDIANS_CTE + """
SELECT k.source, k.feature, coalesce(m.present, 0) AS present, m.median
FROM kept k LEFT JOIN med m ON m.source = k.source AND m.feature = k.feature
"""

IMPUTE_MEDIANS_SQL = "WITH " + KEPT_MEDIANS_CTE + """
SELECT c.id, k.source, k.feature, coalesce(c.num_value, m.median) AS value, c.num_value IS NULL AS imputed
FROM kept k JOIN cells c ON c.source = k.source AND c.feature = k.feature
LEFT JOIN med m ON m.source = k.source AND m.feature = k.feature
"""

MATERIALS_WITH_PROPERTY_SQL = """
SELECT id, count(*) AS rows FROM number_key_values
WHERE key = 'gap_gw' AND id IN (SELECT id FROM systems) GROUP BY id
"""

BAND_GAP_COMPARISON_SQL = "WITH " + FEATURE_CELLS_CTE + """
, sel AS (SELECT DISTINCT id FROM number_key_values WHERE key = 'gap_gw' AND id IN (SELECT id FROM systems)),
g AS (SELECT id, key, value FROM ncells WHERE key IN ('gap', 'gap_hse', 'gap_gw') AND id IN (SELECT id FROM sel)),
x AS (SELECT id, value AS x FROM g WHERE key = 'gap')
SELECT s.id, k.series, x.x, g.value AS y
FROM sel s CROSS JOIN (VALUES ('gap_hse'), ('gap_gw')) AS k(series)
LEFT JOIN x ON x.id = s.id
LEFT JOIN g ON g.id = s.id AND g.key = k.series
"""

GAP_COMPARISON_EXTENT_SQL = "WITH " + FEATURE_CELLS_CTE + """
, sel AS (SELECT DISTINCT id FROM number_key_values WHERE key = 'gap_gw' AND id IN (SELECT id FROM systems))
SELECT max(n.value) AS max_gap, count(DISTINCT s.id) AS materials
FROM sel s LEFT JOIN ncells n ON n.id = s.id AND n.key = 'gap'
"""

CLEAN_KEY_VALUES_SQL = "WITH " + FEATURE_CELLS_CTE + """
SELECT id, key, value FROM npairs WHERE nd <= 1
"""

KEY_VALUE_CONFLICTS_SQL = """
WITH n AS (
  SELECT 'number' AS source, id, key, count(*) AS rows,
         count(DISTINCT CASE WHEN isnan(value) THEN NULL ELSE value END) AS distinct_values
  FROM number_key_values GROUP BY id, key HAVING count(*) >= 2),
t AS (
  SELECT 'text' AS source, id, key, count(*) AS rows, count(DISTINCT value) AS distinct_values
  FROM text_key_values GROUP BY id, key HAVING count(*) >= 2)
SELECT source, id, key, rows, distinct_values,
       CASE WHEN distinct_values <= 1 THEN 'repeat' ELSE 'conflict' END AS kind
FROM (SELECT * FROM n UNION ALL SELECT * FROM t)
"""

CATEGORY_LEVELS_SQL = "WITH " + FEATURE_CELLS_CTE + """
, mf AS (
  SELECT source, feature,
         CAST(count(*) FILTER (WHERE num_value IS NULL AND text_value IS NULL) AS DOUBLE) / count(*) AS fraction
  FROM cells GROUP BY source, feature),
kept AS (SELECT feature FROM mf WHERE fraction <= 0.5 AND source = 'text'),
lv AS (
  SELECT c.feature, c.text_value AS level, count(*) AS materials
  FROM cells c JOIN kept k ON k.feature = c.feature WHERE c.source = 'text'
  GROUP BY c.feature, c.text_value),
nl AS (SELECT feature, count(level) AS feature_levels FROM lv GROUP BY feature)
SELECT lv.feature, lv.level, lv.materials, nl.feature_levels, nl.feature_levels <= 100 AS encodable
FROM lv JOIN nl ON nl.feature = lv.feature
"""
