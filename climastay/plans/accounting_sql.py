"""Reference SQL (DuckDB dialect) for the accounting of inputs, over views named after the input tables."""

from climastay.plans.hotels_sql import CELLS_CTE
from climastay.plans.weather_sql import MONTHLY_CTES

WEATHER_NIGHTS_INPUT_ACCOUNTING = rf"""
WITH {MONTHLY_CTES},{CELLS_CTE},
nights AS (
  SELECT idBank, residence, regexp_extract(zone, '^(\d+|2A|2B) - (.+)$', 2) AS name,
         regexp_matches(zone, '^(\d+|2A|2B) - (.+)$') AS department
  FROM series_catalog WHERE periodicity = 'Mensuelle' AND contains(indicator, 'Nombre de nuitées')
),
wanted AS (SELECT * FROM nights WHERE department AND residence IN ('France', 'Étranger', 'Ensemble')),
matched AS (SELECT DISTINCT w.idBank || ' ' || m.YEAR || '-' || m.MO AS cell FROM wanted w JOIN monthly m ON m.DEPARTEMENT = w.name),
found AS (
  SELECT 'observations' AS source, CASE
    WHEN NOT contains(NAME, ', FR') THEN 'not_french'
    WHEN NOT regexp_matches(DATE, '^\d{{4}}-\d{{2}}-\d{{2}}$') OR TRY_CAST(DATE AS DATE) IS NULL THEN 'bad_date'
    WHEN year(TRY_CAST(DATE AS DATE)) NOT BETWEEN 2010 AND 2019 THEN 'other_years'
    WHEN LATITUDE IS NULL OR LONGITUDE IS NULL THEN 'no_department' ELSE 'used' END AS outcome
  FROM observations
  UNION ALL
  SELECT 'hotel_cells', CASE
    WHEN cell IS NULL OR NOT regexp_matches(cell, '^[+-]?\d+(\.\d+)?$') THEN 'no_number'
    WHEN idBank NOT IN (SELECT idBank FROM series_catalog WHERE idBank IS NOT NULL) THEN 'no_catalog'
    WHEN idBank NOT IN (SELECT idBank FROM nights) THEN 'not_nights'
    WHEN idBank NOT IN (SELECT idBank FROM nights WHERE department) THEN 'not_department'
    WHEN idBank NOT IN (SELECT idBank FROM wanted) THEN 'other_residence'
    WHEN idBank || ' ' || period NOT IN (SELECT cell FROM matched) THEN 'no_weather' ELSE 'used' END
  FROM cells
),
listed AS (
  SELECT 'observations' AS source, unnest(['not_french', 'bad_date', 'other_years', 'no_department', 'used']) AS outcome
  UNION ALL
  SELECT 'hotel_cells', unnest(['no_number', 'no_catalog', 'not_nights', 'not_department', 'other_residence', 'no_weather', 'used'])
)
SELECT l.source, l.outcome, count(f.outcome) AS rows
FROM listed l LEFT JOIN found f ON f.source = l.source AND f.outcome = l.outcome GROUP BY l.source, l.outcome
"""
