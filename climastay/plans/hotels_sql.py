"""Reference SQL (DuckDB dialect) for the hotel-series jobs, over views named after the input tables."""

# CTE ``cells``: every month cell of the wide values, one row per series row and month.
CELLS_CTE = r"""
cells AS (
  SELECT idBank, substr(col, 2, 4) || '-' || substr(col, 7, 2) AS period, cell
  FROM series_values UNPIVOT INCLUDE NULLS (cell FOR col IN (COLUMNS('^m\d{4}_\d{2}$')))
)"""

# CTEs ``values_long`` and ``nights_long`` (departement, residence, period, nights).
NIGHTS_CTES = CELLS_CTE + r""",
values_long AS (
  SELECT idBank, period, CAST(cell AS DOUBLE) AS value FROM cells
  WHERE regexp_matches(cell, '^[+-]?\d+(\.\d+)?$')
),
series AS (
  SELECT idBank, regexp_extract(zone, '^(\d+|2A|2B) - (.+)$', 2) AS departement, residence
  FROM series_catalog
  WHERE periodicity = 'Mensuelle' AND contains(indicator, 'Nombre de nuitées')
    AND regexp_matches(zone, '^(\d+|2A|2B) - (.+)$')
),
nights_long AS (
  SELECT s.departement, s.residence, v.period, sum(v.value) AS nights
  FROM values_long v JOIN series s ON v.idBank = s.idBank
  GROUP BY s.departement, s.residence, v.period
),
pivot3 AS (
  SELECT departement, period,
    max(nights) FILTER (WHERE residence = 'France') AS france,
    max(nights) FILTER (WHERE residence = 'Étranger') AS "foreign",
    max(nights) FILTER (WHERE residence = 'Ensemble') AS total
  FROM nights_long GROUP BY departement, period
)"""

SERIES_CATALOG_MONTHLY_NIGHTS = """
SELECT idBank, zone AS departement, residence, indicator AS indicateur FROM series_catalog
WHERE periodicity = 'Mensuelle' AND contains(indicator, 'Nombre de nuitées')
"""

SERIES_VALUES_LONG = f"""
WITH {NIGHTS_CTES}
SELECT idBank, period, value FROM values_long
"""

HOTEL_NIGHTS_LONG = f"""
WITH {NIGHTS_CTES}
SELECT departement, residence, period, nights FROM nights_long
"""

SERIES_ORPHANS = """
WITH c AS (SELECT DISTINCT idBank FROM series_catalog), v AS (SELECT DISTINCT idBank FROM series_values)
SELECT coalesce(c.idBank, v.idBank) AS idBank, CASE WHEN c.idBank IS NULL THEN 'no_catalog' ELSE 'no_values' END AS side
FROM c FULL JOIN v ON c.idBank = v.idBank WHERE c.idBank IS NULL OR v.idBank IS NULL
"""

ZONE_DIMENSION = r"""
SELECT zone,
  CASE WHEN regexp_matches(zone, '^(\d+|2A|2B) - (.+)$') THEN 'department' ELSE 'other' END AS kind,
  CASE WHEN regexp_matches(zone, '^(\d+|2A|2B) - (.+)$') THEN regexp_extract(zone, '^(\d+|2A|2B) - (.+)$', 1) END AS code,
  CASE WHEN regexp_matches(zone, '^(\d+|2A|2B) - (.+)$') THEN regexp_extract(zone, '^(\d+|2A|2B) - (.+)$', 2) END AS name,
  count(DISTINCT idBank) AS series
FROM series_catalog GROUP BY zone
"""

SERIES_CELL_COVERAGE = f"""
WITH {CELLS_CTE},
k AS (
  SELECT idBank, CASE WHEN cell IS NULL OR trim(cell) = '' THEN 'missing'
                      WHEN regexp_matches(cell, '^[+-]?\\d+(\\.\\d+)?$') THEN 'numeric'
                      WHEN cell IN ('nd', 's') THEN 'coded' ELSE 'other' END AS kind
  FROM cells
),
r AS (SELECT idBank, count(*) AS rows FROM series_values GROUP BY idBank)
SELECT r.idBank, r.rows, count(*) AS cells,
  count(*) FILTER (WHERE kind = 'numeric') AS numeric, count(*) FILTER (WHERE kind = 'missing') AS missing,
  count(*) FILTER (WHERE kind = 'coded') AS coded, count(*) FILTER (WHERE kind = 'other') AS other
FROM r JOIN k ON r.idBank = k.idBank GROUP BY r.idBank, r.rows
"""

HOTEL_NIGHTS_ANNUAL_TOTALS = f"""
WITH {NIGHTS_CTES}
SELECT departement, residence, substr(period, 1, 4) AS year, sum(nights) AS nights, CAST(count(*) AS INTEGER) AS months
FROM nights_long GROUP BY departement, residence, substr(period, 1, 4)
"""

FOREIGN_SHARE_OF_NIGHTS = f"""
WITH {NIGHTS_CTES}
SELECT departement, period, "foreign", total, "foreign" / total AS foreign_share
FROM pivot3 WHERE "foreign" IS NOT NULL AND total > 0
"""

NIGHTS_YEAR_OVER_YEAR = f"""
WITH {NIGHTS_CTES}
SELECT c.departement, c.residence, c.period, c.nights, p.nights AS nights_prev,
       CASE WHEN p.nights IS NOT NULL AND p.nights <> 0 THEN c.nights / p.nights - 1 END AS change_ratio
FROM nights_long c LEFT JOIN nights_long p
  ON p.departement = c.departement AND p.residence = c.residence
 AND p.period = CAST(CAST(substr(c.period, 1, 4) AS INTEGER) - 1 AS VARCHAR) || substr(c.period, 5)
WHERE substr(c.period, 1, 4) BETWEEN '2011' AND '2019'
"""

TOP_DEPARTMENTS_BY_NIGHTS = f"""
WITH {NIGHTS_CTES}
SELECT period, CAST(rank AS INTEGER) AS rank, departement, nights FROM (
  SELECT *, row_number() OVER (PARTITION BY period ORDER BY nights DESC, departement) AS rank
  FROM nights_long WHERE residence = 'Ensemble'
) WHERE rank <= 10
"""

RESIDENCE_TOTAL_CONSISTENCY = f"""
WITH {NIGHTS_CTES}
SELECT departement, period, france, "foreign", total, total - (france + "foreign") AS gap
FROM pivot3
WHERE france IS NOT NULL AND "foreign" IS NOT NULL AND total IS NOT NULL
  AND abs(total - (france + "foreign")) > 0.005 * abs(total)
"""

NIGHTS_SEASONAL_PEAK_MONTH = f"""
WITH {NIGHTS_CTES}
SELECT departement, residence, substr(period, 1, 4) AS year,
  arg_max(period, (nights, -CAST(replace(period, '-', '') AS INTEGER))) AS peak_period,
  max(nights) AS peak_nights, sum(nights) AS year_nights
FROM nights_long GROUP BY departement, residence, substr(period, 1, 4)
"""

SERIES_REVISION_UPSERT = f"""
WITH {NIGHTS_CTES},
base AS (SELECT idBank, period, max(value) AS value FROM values_long GROUP BY idBank, period),
rel AS (
  SELECT idBank, period, CAST(value AS DOUBLE) AS value, published_at, revision FROM series_revisions
  WHERE regexp_matches(value, '^[+-]?\\d+(\\.\\d+)?$')
),
latest AS (
  SELECT * FROM rel
  QUALIFY row_number() OVER (PARTITION BY idBank, period ORDER BY published_at DESC, revision DESC, value DESC) = 1
)
SELECT coalesce(l.idBank, b.idBank) AS idBank, coalesce(l.period, b.period) AS period,
  CASE WHEN l.idBank IS NOT NULL THEN l.value ELSE b.value END AS value,
  CASE WHEN l.idBank IS NOT NULL THEN 'revision' ELSE 'base' END AS source,
  CAST(CASE WHEN l.idBank IS NOT NULL THEN l.revision ELSE 0 END AS INTEGER) AS revision
FROM latest l FULL JOIN base b ON l.idBank = b.idBank AND l.period = b.period
"""

CASES: dict[str, str] = {
    "series_catalog_monthly_nights": SERIES_CATALOG_MONTHLY_NIGHTS,
    "series_values_long": SERIES_VALUES_LONG,
    "hotel_nights_long": HOTEL_NIGHTS_LONG,
    "series_orphans": SERIES_ORPHANS,
    "zone_dimension": ZONE_DIMENSION,
    "series_cell_coverage": SERIES_CELL_COVERAGE,
    "hotel_nights_annual_totals": HOTEL_NIGHTS_ANNUAL_TOTALS,
    "foreign_share_of_nights": FOREIGN_SHARE_OF_NIGHTS,
    "nights_year_over_year": NIGHTS_YEAR_OVER_YEAR,
    "top_departments_by_nights": TOP_DEPARTMENTS_BY_NIGHTS,
    "residence_total_consistency": RESIDENCE_TOTAL_CONSISTENCY,
    "nights_seasonal_peak_month": NIGHTS_SEASONAL_PEAK_MONTH,
    "series_revision_upsert": SERIES_REVISION_UPSERT,
}


def _wide_columns() -> str:
    periods = [f"{y}-{m:02d}" for y in range(2010, 2020) for m in range(1, 13)]
    return ",\n  ".join(f"sum(nights) FILTER (WHERE period = '{p}') AS \"{p}\"" for p in periods)


HOTEL_NIGHTS_BY_RESIDENCE = f"""
WITH {NIGHTS_CTES}
SELECT departement, residence,
  {_wide_columns()}
FROM nights_long GROUP BY departement, residence
"""

CASES["hotel_nights_by_residence"] = HOTEL_NIGHTS_BY_RESIDENCE

HOTEL_NIGHTS_GAPS_FILLED = f"""
WITH {NIGHTS_CTES},
best AS (SELECT idBank, CAST(period || '-01' AS DATE) AS month, max(value) AS value FROM values_long GROUP BY ALL),
months AS (
  SELECT idBank, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM best GROUP BY idBank
),
filled AS (
  SELECT m.idBank, m.month, b.value,
    CASE WHEN b.value IS NULL THEN
      CASE WHEN p.value IS NULL THEN n.value WHEN n.value IS NULL THEN p.value ELSE (p.value + n.value) / 2 END END AS estimate
  FROM months m
  LEFT JOIN best b ON b.idBank = m.idBank AND b.month = m.month
  LEFT JOIN best p ON p.idBank = m.idBank AND p.month = m.month - INTERVAL 1 YEAR
  LEFT JOIN best n ON n.idBank = m.idBank AND n.month = m.month + INTERVAL 1 YEAR
)
SELECT s.departement, s.residence, strftime(f.month, '%Y-%m') AS period, sum(f.value) AS reported,
  count(*) FILTER (WHERE f.value IS NULL) AS gaps,
  count(*) FILTER (WHERE f.value IS NULL AND f.estimate IS NULL) AS open_gaps,
  sum(coalesce(f.value, f.estimate)) AS nights
FROM filled f JOIN (SELECT DISTINCT * FROM series) s ON s.idBank = f.idBank
GROUP BY s.departement, s.residence, f.month
"""

CASES["hotel_nights_gaps_filled"] = HOTEL_NIGHTS_GAPS_FILLED
