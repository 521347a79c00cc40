"""Independent SQL (DuckDB dialect) stating what the weather jobs return.

Each statement reads the raw tables by name and computes the job's result
independently of the Spark code (its own JSON parser, no shared helpers);
the tests compare the two.
"""

# Clean forecast rows of every successful response.
FORECAST_TABLE_SQL = """
WITH ok AS (
  SELECT response_id, city_id, requested_at, try(CAST(body AS JSON)) AS j
  FROM forecast_responses
  WHERE status_code = 200 AND json_valid(body) AND json_type(try(CAST(body AS JSON)), '$.list') = 'ARRAY'
), rec AS (
  SELECT response_id, city_id, requested_at, CAST(i AS INTEGER) AS record_index,
         json_extract(j, concat('$.list[', i, ']')) AS r
  FROM ok, range(CAST(json_array_length(j, '$.list') AS BIGINT)) t(i)
)
SELECT response_id, city_id, record_index,
  CAST(trunc(TRY_CAST(r->>'dt' AS DOUBLE)) AS BIGINT) AS dt,
  r->>'dt_txt' AS "timestamp",
  CAST(trunc(TRY_CAST(r->>'visibility' AS DOUBLE)) AS INTEGER) AS visibility,
  CAST(trunc(TRY_CAST(r->>'pop' AS DOUBLE)) AS INTEGER) AS pop,
  TRY_CAST(r->'main'->>'temp' AS DOUBLE) AS temp,
  TRY_CAST(r->'main'->>'feels_like' AS DOUBLE) AS feels_like,
  TRY_CAST(r->'main'->>'temp_min' AS DOUBLE) AS temp_min,
  TRY_CAST(r->'main'->>'temp_max' AS DOUBLE) AS temp_max,
  CAST(trunc(TRY_CAST(r->'main'->>'pressure' AS DOUBLE)) AS INTEGER) AS pressure,
  CAST(trunc(TRY_CAST(r->'main'->>'sea_level' AS DOUBLE)) AS INTEGER) AS sea_level,
  CAST(trunc(TRY_CAST(r->'main'->>'grnd_level' AS DOUBLE)) AS INTEGER) AS ground_level,
  CAST(trunc(TRY_CAST(r->'main'->>'humidity' AS DOUBLE)) AS INTEGER) AS humidity,
  TRY_CAST(r->'main'->>'temp_kf' AS DOUBLE) AS temp_kf,
  CAST(trunc(TRY_CAST(r->'clouds'->>'all' AS DOUBLE)) AS INTEGER) AS cloud_coverage,
  TRY_CAST(r->'wind'->>'speed' AS DOUBLE) AS wind_speed,
  CAST(trunc(TRY_CAST(r->'wind'->>'deg' AS DOUBLE)) AS INTEGER) AS wind_deg,
  TRY_CAST(r->'wind'->>'gust' AS DOUBLE) AS wind_gust,
  r->'sys'->>'pod' AS part_of_day,
  CASE WHEN (r->'rain') IS NULL OR json_type(r->'rain') = 'NULL' THEN 0.0
       ELSE TRY_CAST(r->'rain'->>'3h' AS DOUBLE) END AS rain_volume_3h,
  COALESCE(r->'weather'->0->>'main', '') AS weather_main,
  COALESCE(r->'weather'->0->>'description', '') AS weather_description,
  COALESCE(r->'weather'->0->>'icon', '') AS weather_icon
FROM rec
"""

# Success or failure of every forecast API call.
RESPONSE_STATUS_SQL = """
SELECT response_id, city_id, requested_at,
  CASE WHEN ok THEN 'success' ELSE 'failed' END AS status,
  CASE WHEN ok THEN NULL
       WHEN status_code IS NULL THEN 'transport_error'
       WHEN status_code <> 200 THEN 'http_status'
       ELSE 'invalid_body' END AS reason,
  CAST(CASE WHEN ok THEN json_array_length(try(CAST(body AS JSON)), '$.list') ELSE 0 END AS INTEGER) AS records
FROM (
  SELECT *, COALESCE(status_code = 200 AND json_valid(body)
                     AND json_type(try(CAST(body AS JSON)), '$.list') = 'ARRAY', FALSE) AS ok
  FROM forecast_responses
)
"""

# First weather condition of a landed row: the text between the first '{' and '}' holds
# "'key': 'value'" pairs, with double quotes around values that contain an apostrophe.
_LANDED_WEATHER = """
  COALESCE(CASE WHEN regexp_matches(weather, '^\\s*\\[\\s*\\{') THEN
    COALESCE(NULLIF(regexp_extract(regexp_extract(weather, '\\{[^}]*\\}'), '''{k}'':\\s*''([^'']*)''', 1), ''),
             regexp_extract(regexp_extract(weather, '\\{[^}]*\\}'), '''{k}'':\\s*"([^"]*)"', 1)) END, '')
"""


def _landed_weather(key: str) -> str:
    return _LANDED_WEATHER.replace("{k}", key)


# Typed 22-column rows of the landed forecast CSV.
LANDED_CLEAN_SQL = f"""
SELECT source_file, row_no,
  CAST(trunc(TRY_CAST(dt AS DOUBLE)) AS BIGINT) AS dt,
  dt_txt AS "timestamp",
  CAST(trunc(TRY_CAST(visibility AS DOUBLE)) AS INTEGER) AS visibility,
  CAST(trunc(TRY_CAST(pop AS DOUBLE)) AS INTEGER) AS pop,
  TRY_CAST(main_temp AS DOUBLE) AS temp,
  TRY_CAST(main_feels_like AS DOUBLE) AS feels_like,
  TRY_CAST(main_temp_min AS DOUBLE) AS temp_min,
  TRY_CAST(main_temp_max AS DOUBLE) AS temp_max,
  CAST(trunc(TRY_CAST(main_pressure AS DOUBLE)) AS INTEGER) AS pressure,
  CAST(trunc(TRY_CAST(main_sea_level AS DOUBLE)) AS INTEGER) AS sea_level,
  CAST(trunc(TRY_CAST(main_grnd_level AS DOUBLE)) AS INTEGER) AS ground_level,
  CAST(trunc(TRY_CAST(main_humidity AS DOUBLE)) AS INTEGER) AS humidity,
  TRY_CAST(main_temp_kf AS DOUBLE) AS temp_kf,
  CAST(trunc(TRY_CAST(clouds_all AS DOUBLE)) AS INTEGER) AS cloud_coverage,
  TRY_CAST(wind_speed AS DOUBLE) AS wind_speed,
  CAST(trunc(TRY_CAST(wind_deg AS DOUBLE)) AS INTEGER) AS wind_deg,
  TRY_CAST(wind_gust AS DOUBLE) AS wind_gust,
  sys_pod AS part_of_day,
  CASE WHEN rain IS NULL THEN 0.0 ELSE TRY_CAST(json_extract_string(rain, '$."3h"') AS DOUBLE) END AS rain_volume_3h,
  {_landed_weather('main')} AS weather_main,
  {_landed_weather('description')} AS weather_description,
  {_landed_weather('icon')} AS weather_icon
FROM forecast_landed
"""

# The first weather condition's fields of every landed row.
LANDED_WEATHER_FIELDS_SQL = f"""
SELECT source_file, row_no,
  {_landed_weather('main')} AS weather_main,
  {_landed_weather('description')} AS weather_description,
  {_landed_weather('icon')} AS weather_icon
FROM forecast_landed
"""

# Newest forecast per city and forecast time.
LATEST_FORECAST_SQL = f"""
WITH f AS (
  SELECT t.*, r.requested_at FROM ({FORECAST_TABLE_SQL}) t JOIN forecast_responses r USING (response_id)
  WHERE t.dt IS NOT NULL
)
SELECT city_id, dt, response_id, requested_at, temp, humidity, rain_volume_3h, weather_main
FROM f
QUALIFY row_number() OVER (PARTITION BY city_id, dt ORDER BY requested_at DESC, response_id DESC) = 1
"""

# Daily figures per city from the latest forecast of each time.
DAILY_SUMMARY_SQL = f"""
WITH f AS (
  SELECT t.*, r.requested_at FROM ({FORECAST_TABLE_SQL}) t JOIN forecast_responses r USING (response_id)
  WHERE t.dt IS NOT NULL
), latest AS (
  SELECT * FROM f
  QUALIFY row_number() OVER (PARTITION BY city_id, dt ORDER BY requested_at DESC, response_id DESC) = 1
)
SELECT city_id, CAST(to_timestamp(dt) AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS records,
  avg(temp) AS temp_avg, min(temp_min) AS temp_low, max(temp_max) AS temp_high,
  sum(rain_volume_3h) AS rain_total, count(*) FILTER (WHERE rain_volume_3h > 0) AS rainy_slots
FROM latest GROUP BY ALL
"""

# How forecasts for the same city and time change across requests.
FORECAST_REVISIONS_SQL = f"""
WITH f AS (
  SELECT t.*, r.requested_at FROM ({FORECAST_TABLE_SQL}) t JOIN forecast_responses r USING (response_id)
  WHERE t.dt IS NOT NULL
)
SELECT city_id, dt, count(*) AS forecasts, max(temp) - min(temp) AS temp_spread,
  min(requested_at) AS first_requested_at, max(requested_at) AS last_requested_at,
  count(DISTINCT rain_volume_3h) >= 2 AS rain_changed
FROM f GROUP BY ALL
"""

# Errors of earlier temperature forecasts per city and days ahead.
FORECAST_SKILL_SQL = f"""
WITH f AS (
  SELECT t.city_id, t.dt, t.temp, t.response_id, t.record_index, r.requested_at
  FROM ({FORECAST_TABLE_SQL}) t JOIN forecast_responses r USING (response_id) WHERE t.dt IS NOT NULL AND t.temp IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER w AS place, first_value(temp) OVER w AS last_temp
  FROM f WINDOW w AS (PARTITION BY city_id, dt ORDER BY requested_at DESC, response_id DESC, record_index DESC)
)
SELECT city_id, CAST(floor((dt - epoch(requested_at)) / 86400) AS INTEGER) AS lead_days, count(*) AS forecasts,
  avg(abs(temp - last_temp)) AS mean_error, max(abs(temp - last_temp)) AS max_error
FROM ranked WHERE place > 1 GROUP BY ALL
"""
