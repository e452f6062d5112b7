"""Reference SQL (DuckDB dialect) for the observation jobs, over views named after the input tables."""

# CTEs ``checked`` (raw rows with their reject reason) and ``valid`` (typed, codes as nulls).
VALID_CTES = r"""
raw AS (
  SELECT *, CASE WHEN regexp_matches(DATE, '^\d{4}-\d{2}-\d{2}$')
                 THEN CAST(try_strptime(DATE, '%Y-%m-%d') AS DATE) END AS d
  FROM observations
),
checked AS (
  SELECT *, CASE
    WHEN d IS NULL THEN 'bad_date'
    WHEN STATION IS NULL OR NOT regexp_matches(STATION, '^\d{11}$') THEN 'bad_station'
    WHEN LATITUDE IS NULL OR LONGITUDE IS NULL THEN 'no_position'
    WHEN LATITUDE < -90 OR LATITUDE > 90 OR LONGITUDE < -180 OR LONGITUDE > 180
         OR (LATITUDE = 0 AND LONGITUDE = 0) OR isnan(LATITUDE) OR isnan(LONGITUDE) THEN 'bad_position'
    END AS reason
  FROM raw
),
valid AS (
  SELECT STATION, d AS DATE, LATITUDE, LONGITUDE, ELEVATION, NAME,
    CASE WHEN TEMP <> 9999.9 THEN TEMP END AS TEMP, CASE WHEN DEWP <> 9999.9 THEN DEWP END AS DEWP,
    CASE WHEN SLP <> 9999.9 THEN SLP END AS SLP, CASE WHEN STP <> 9999.9 THEN STP END AS STP,
    CASE WHEN VISIB <> 999.9 THEN VISIB END AS VISIB, CASE WHEN WDSP <> 999.9 THEN WDSP END AS WDSP,
    CASE WHEN MXSPD <> 999.9 THEN MXSPD END AS MXSPD, CASE WHEN GUST <> 999.9 THEN GUST END AS GUST,
    CASE WHEN MAX <> 9999.9 THEN MAX END AS MAX, CASE WHEN MIN <> 9999.9 THEN MIN END AS MIN,
    CASE WHEN PRCP <> 99.99 THEN PRCP END AS PRCP, CASE WHEN SNDP <> 999.9 THEN SNDP END AS SNDP,
    FRSHTT, ingested_at
  FROM checked WHERE reason IS NULL
)"""

OBSERVATIONS_VALIDATE = f"""
WITH {VALID_CTES}
SELECT * FROM valid
"""

OBSERVATION_REJECTS = f"""
WITH {VALID_CTES}
SELECT STATION, DATE, LATITUDE, LONGITUDE, NAME, ingested_at, reason FROM checked WHERE reason IS NOT NULL
"""

OBSERVATIONS_DEDUP_LATEST = f"""
WITH {VALID_CTES}
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY STATION, DATE ORDER BY ingested_at DESC,
    TEMP DESC NULLS LAST, MAX DESC NULLS LAST, MIN DESC NULLS LAST) AS rn
  FROM valid
) WHERE rn = 1
"""

OBSERVATIONS_PARTITIONED_ARCHIVE = f"""
WITH {VALID_CTES}
SELECT *, CAST(year(DATE) AS INTEGER) AS year, CAST(month(DATE) AS INTEGER) AS month FROM valid
"""

OBSERVATION_DUPLICATE_SUMMARY = """
WITH per_day AS (
  SELECT STATION, DATE, count(*) AS versions FROM (SELECT DISTINCT * FROM observations) GROUP BY STATION, DATE
),
r AS (SELECT STATION, count(*) AS rows FROM observations GROUP BY STATION)
SELECT r.STATION, CAST(r.rows AS BIGINT) AS rows, CAST(sum(p.versions) AS BIGINT) AS distinct_rows,
       CAST(r.rows - sum(p.versions) AS BIGINT) AS repeated_rows, CAST(count(*) AS BIGINT) AS station_days,
       CAST(count(*) FILTER (WHERE p.versions >= 2) AS BIGINT) AS corrected_days
FROM r JOIN per_day p ON r.STATION = p.STATION
GROUP BY r.STATION, r.rows
"""

OBSERVATION_LATE_ARRIVALS = f"""
WITH {VALID_CTES}
SELECT STATION, strftime(DATE, '%Y-%m') AS month, count(*) AS rows,
       count(*) FILTER (WHERE date_diff('day', DATE, CAST(ingested_at AS DATE)) > 2) AS late_rows,
       CAST(max(date_diff('day', DATE, CAST(ingested_at AS DATE))) AS INTEGER) AS max_delay_days
FROM valid GROUP BY STATION, strftime(DATE, '%Y-%m')
"""

STATION_PLACEHOLDER_RATES = """
SELECT STATION, count(*) AS rows,
  count(*) FILTER (WHERE TEMP = 9999.9) / count(*) AS temp_coded_share,
  count(*) FILTER (WHERE SLP = 9999.9) / count(*) AS slp_coded_share,
  count(*) FILTER (WHERE VISIB = 999.9) / count(*) AS visib_coded_share,
  count(*) FILTER (WHERE PRCP = 99.99) / count(*) AS prcp_coded_share
FROM observations GROUP BY STATION
"""

STATION_POSITION_CHANGES = f"""
WITH {VALID_CTES},
p AS (
  SELECT STATION, LATITUDE, LONGITUDE, min(DATE) AS first_date, max(DATE) AS last_date, count(*) AS rows
  FROM valid GROUP BY STATION, LATITUDE, LONGITUDE
)
SELECT * FROM p WHERE STATION IN (SELECT STATION FROM p GROUP BY STATION HAVING count(*) >= 2)
"""

STATION_MONTH_COMPLETENESS = f"""
WITH {VALID_CTES}
SELECT STATION, strftime(DATE, '%Y-%m') AS month, CAST(count(DISTINCT DATE) AS INTEGER) AS reported_days,
       CAST(day(last_day(min(DATE))) AS INTEGER) AS days_in_month,
       count(DISTINCT DATE) / day(last_day(min(DATE))) AS completeness, count(*) AS rows
FROM valid WHERE year(DATE) BETWEEN 2010 AND 2019
GROUP BY STATION, strftime(DATE, '%Y-%m')
"""

STATION_OUTLIER_DAYS = f"""
WITH {VALID_CTES},
t AS (SELECT *, strftime(DATE, '%Y-%m') AS m FROM valid WHERE TEMP IS NOT NULL),
s AS (
  SELECT STATION, m, count(*) AS n, avg(TEMP) AS month_mean, stddev_pop(TEMP) AS month_std
  FROM t GROUP BY STATION, m
)
SELECT t.STATION, t.DATE, t.TEMP, t.ingested_at, s.month_mean, s.month_std
FROM t JOIN s ON t.STATION = s.STATION AND t.m = s.m
WHERE s.n >= 10 AND s.month_std > 0 AND abs(t.TEMP - s.month_mean) > 3 * s.month_std
"""

HEAVY_HITTER_STATIONS = """
WITH c AS (SELECT STATION, CAST(count(*) AS DOUBLE) AS rows_approx FROM observations GROUP BY STATION),
t AS (SELECT sum(rows_approx) AS n FROM c)
SELECT STATION, rows_approx, rows_approx / n AS share FROM c, t WHERE rows_approx >= 0.01 * n
"""

STATION_REGISTRY_POSITION_CHECK = f"""
WITH {VALID_CTES},
v AS (SELECT row_number() OVER () AS rid, * FROM valid),
reg AS (
  SELECT station, CAST(try_strptime("begin", '%Y%m%d') AS DATE) AS b, CAST(try_strptime("end", '%Y%m%d') AS DATE) AS e,
         lat, lon FROM stations
),
m AS (
  SELECT v.rid, v.STATION, v.LATITUDE, v.LONGITUDE, r.station AS rs, r.lat AS rlat, r.lon AS rlon
  FROM v LEFT JOIN reg r ON r.station = v.STATION AND r.b <= v.DATE AND v.DATE <= r.e
  QUALIFY row_number() OVER (PARTITION BY v.rid ORDER BY r.b DESC, r.e DESC, r.lat ASC NULLS LAST, r.lon ASC NULLS LAST) = 1
),
o AS (
  SELECT *, CASE WHEN rlat IS NOT NULL AND rlon IS NOT NULL THEN
    2 * 6356752.0 * atan2(sqrt(least(a, 1.0)), sqrt(1 - least(a, 1.0))) END AS offset_m
  FROM (SELECT *, sin(radians(rlat - LATITUDE) / 2) * sin(radians(rlat - LATITUDE) / 2)
               + cos(radians(LATITUDE)) * cos(radians(rlat)) * sin(radians(rlon - LONGITUDE) / 2) * sin(radians(rlon - LONGITUDE) / 2) AS a
        FROM m)
)
SELECT STATION, count(*) AS rows, count(*) FILTER (WHERE rs IS NULL) AS no_registry,
       count(*) FILTER (WHERE offset_m > 1000) AS far, max(offset_m) AS max_offset_m
FROM o GROUP BY STATION
"""

CASES: dict[str, str] = {
    "observations_validate": OBSERVATIONS_VALIDATE,
    "observation_rejects": OBSERVATION_REJECTS,
    "observations_dedup_latest": OBSERVATIONS_DEDUP_LATEST,
    "observations_partitioned_archive": OBSERVATIONS_PARTITIONED_ARCHIVE,
    "observation_duplicate_summary": OBSERVATION_DUPLICATE_SUMMARY,
    "observation_late_arrivals": OBSERVATION_LATE_ARRIVALS,
    "station_placeholder_rates": STATION_PLACEHOLDER_RATES,
    "station_position_changes": STATION_POSITION_CHANGES,
    "station_month_completeness": STATION_MONTH_COMPLETENESS,
    "station_outlier_days": STATION_OUTLIER_DAYS,
    "heavy_hitter_stations": HEAVY_HITTER_STATIONS,
    "station_registry_position_check": STATION_REGISTRY_POSITION_CHECK,
}
