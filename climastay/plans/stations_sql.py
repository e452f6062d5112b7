"""Reference SQL (DuckDB dialect) for the station registry jobs, over views named after the input tables."""

from climastay.plans.gazetteer_sql import CENTRES_CTES, haversine, nearest_cte

_TAGGED = f"""{CENTRES_CTES},
fr AS (SELECT * FROM stations WHERE country = 'FR'),{nearest_cte('nearest', 'fr', 'lat', 'lon')},
tagged AS (
  SELECT fr.*, n.dep_name AS departement, n.dep_code AS depNum, n.distance_m
  FROM fr LEFT JOIN nearest n ON fr.lat = n.plat AND fr.lon = n.plon
)"""

STATION_DEPARTMENT_TAGGING = f"""
WITH {_TAGGED}
SELECT station, name, country, lat, lon, elev, "begin", "end", departement, depNum FROM tagged
"""

STATION_CENTROID_DISTANCE = f"""
WITH {_TAGGED}
SELECT station, lat, lon, departement, depNum, distance_m FROM tagged
"""

STATION_NEAREST_DEPARTMENTS_K3 = f"""
WITH {CENTRES_CTES},
pos AS (SELECT DISTINCT station, lat, lon FROM stations WHERE country = 'FR' AND lat IS NOT NULL AND lon IS NOT NULL),
d AS (
  SELECT p.station, p.lat, p.lon, c.code AS depNum, c.name AS departement,
         {haversine('p.lat', 'p.lon', 'c.Lat', 'c.Long')} AS distance_m
  FROM pos p, centres c
)
SELECT station, lat, lon, CAST(rank AS INTEGER) AS rank, depNum, departement, distance_m FROM (
  SELECT *, row_number() OVER (PARTITION BY station, lat, lon ORDER BY distance_m, depNum, departement) AS rank FROM d
) WHERE rank <= 3
"""

DEPARTMENT_STATION_COVERAGE = f"""
WITH {_TAGGED},
depts AS (SELECT DISTINCT code AS depNum, name AS departement FROM centres)
SELECT d.depNum, d.departement, count(DISTINCT t.station) AS stations,
       avg(t.distance_m) AS mean_distance_m, max(t.distance_m) AS max_distance_m
FROM depts d LEFT JOIN tagged t ON t.depNum = d.depNum AND t.departement = d.departement
GROUP BY d.depNum, d.departement
"""

STATION_REGISTRY_CLEAN = """
WITH cur AS (
  SELECT * FROM stations
  QUALIFY row_number() OVER (PARTITION BY station ORDER BY "begin" DESC NULLS LAST, "end" DESC NULLS LAST,
                             name ASC NULLS LAST, lat ASC NULLS LAST, lon ASC NULLS LAST) = 1
),
pos AS (
  SELECT station, CAST(count(DISTINCT (lat, lon)) AS INTEGER) AS positions
  FROM stations WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY station
)
SELECT c.station, c.name, upper(trim(c.country)) AS country,
  CASE WHEN NOT (c.lat IS NULL OR c.lon IS NULL OR c.lat < -90 OR c.lat > 90 OR c.lon < -180 OR c.lon > 180
                 OR (c.lat = 0 AND c.lon = 0)) THEN c.lat END AS lat,
  CASE WHEN NOT (c.lat IS NULL OR c.lon IS NULL OR c.lat < -90 OR c.lat > 90 OR c.lon < -180 OR c.lon > 180
                 OR (c.lat = 0 AND c.lon = 0)) THEN c.lon END AS lon,
  c.elev, CAST(try_strptime(c."begin", '%Y%m%d') AS DATE) AS begin_date,
  CAST(try_strptime(c."end", '%Y%m%d') AS DATE) AS end_date, coalesce(p.positions, 0) AS positions
FROM cur c LEFT JOIN pos p ON c.station = p.station
"""

FRENCH_STATION_SET_MISMATCH = """
WITH n AS (SELECT DISTINCT STATION AS station FROM observations WHERE contains(NAME, ', FR')),
c AS (SELECT DISTINCT station FROM stations WHERE country = 'FR')
SELECT coalesce(n.station, c.station) AS station, n.station IS NOT NULL AS in_name_set,
       c.station IS NOT NULL AS in_country_set
FROM n FULL JOIN c ON n.station = c.station
WHERE n.station IS NULL OR c.station IS NULL
"""

CASES: dict[str, str] = {
    "station_department_tagging": STATION_DEPARTMENT_TAGGING,
    "station_centroid_distance": STATION_CENTROID_DISTANCE,
    "station_nearest_departments_k3": STATION_NEAREST_DEPARTMENTS_K3,
    "department_station_coverage": DEPARTMENT_STATION_COVERAGE,
    "station_registry_clean": STATION_REGISTRY_CLEAN,
    "french_station_set_mismatch": FRENCH_STATION_SET_MISMATCH,
}
