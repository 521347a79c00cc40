"""Independent SQL (DuckDB dialect) stating what the marketing jobs return.

The statements split stage lines with their own expression and validate with
DuckDB casts; the tests compare them with the Spark jobs.
"""

# Every data line with its fields split under the stage dialect.
_SPLIT = r"""
  SELECT file_path, file_arrived_at, line_no, line,
    list_transform(
      regexp_extract_all(line || ',', '("(?:[^"]|"")*"|(?:\\.|[^,\\])*),', 1),
      lambda f: CASE WHEN f = '' THEN NULL
                WHEN regexp_full_match(f, '"(?:[^"]|"")*"') THEN replace(substr(f, 2, length(f) - 2), '""', '"')
                ELSE regexp_replace(f, '\\(.)', '\1', 'g') END) AS x
  FROM ad_stage_lines WHERE line_no > 1
"""


def _int(i: int, t: str = "INTEGER") -> str:
    return f"CASE WHEN regexp_full_match(trim(x[{i}]), '[+-]?[0-9]+') THEN TRY_CAST(trim(x[{i}]) AS {t}) END"


def _nan(i: int, t: str = "INTEGER") -> str:
    return f"WHEN x[{i}] IS NOT NULL AND ({_int(i, t)}) IS NULL THEN 'not_a_number'"


# Lines with typed values and the reason of the first failing check.
CLASSIFIED_SQL = f"""
WITH s AS ({_SPLIT}),
t AS (
  SELECT *, TRY_CAST(x[9] AS DECIMAL(38,18)) AS spent_wide FROM s
)
SELECT file_path, file_arrived_at, line_no, line,
  {_int(1)} AS ad_id, {_int(2)} AS xyz_campaign_id, {_int(3)} AS fb_campaign_id,
  x[4] AS age, x[5] AS gender, {_int(6)} AS interest, {_int(7, 'BIGINT')} AS Impressions,
  {_int(8)} AS Clicks, CAST(round(spent_wide, 2) AS DECIMAL(10,2)) AS Spent,
  {_int(10)} AS Total_Conversion, {_int(11)} AS Approved_Conversion,
  CASE WHEN len(x) <> 11 THEN 'column_count'
       WHEN x[1] IS NULL OR x[1] = '' THEN 'null_key'
       {_nan(1)} {_nan(2)} {_nan(3)}
       WHEN length(x[4]) > 5 THEN 'too_long'
       WHEN length(x[5]) > 1 THEN 'too_long'
       {_nan(6)} {_nan(7, 'BIGINT')} {_nan(8)}
       WHEN x[9] IS NOT NULL AND spent_wide IS NULL THEN 'not_a_number'
       WHEN abs(round(spent_wide, 2)) > 99999999.99 THEN 'decimal_overflow'
       {_nan(10)} {_nan(11)}
  END AS reason
FROM t
"""

# Loaded rows with their file and line.
STAGE_LOAD_SQL = f"""
SELECT file_path, line_no, ad_id, xyz_campaign_id, fb_campaign_id, age, gender, interest, Impressions,
       Clicks, Spent, Total_Conversion, Approved_Conversion
FROM ({CLASSIFIED_SQL}) WHERE reason IS NULL
"""

# Rejected lines with their reason.
LOAD_REJECTS_SQL = f"""
SELECT file_path, line_no, line, reason FROM ({CLASSIFIED_SQL}) WHERE reason IS NOT NULL
"""

# Per file: data lines, loaded, rejected.
FILE_LOAD_REPORT_SQL = f"""
SELECT f.file_path, f.file_arrived_at,
  COALESCE(c.data_lines, 0) AS data_lines, COALESCE(c.loaded, 0) AS loaded, COALESCE(c.rejected, 0) AS rejected
FROM (SELECT file_path, max(file_arrived_at) AS file_arrived_at FROM ad_stage_lines GROUP BY 1) f
LEFT JOIN (SELECT file_path, count(*) AS data_lines, count(*) FILTER (WHERE reason IS NULL) AS loaded,
                  count(*) FILTER (WHERE reason IS NOT NULL) AS rejected
           FROM ({CLASSIFIED_SQL}) GROUP BY 1) c USING (file_path)
"""

# Primary key values loaded more than once.
KEY_VIOLATIONS_SQL = f"""
SELECT ad_id, count(*) AS occurrences, count(DISTINCT file_path) AS files
FROM ({STAGE_LOAD_SQL}) GROUP BY 1 HAVING count(*) > 1
"""

_KPIS = """
SELECT {dims}, count(*) AS ads, sum(Impressions) AS impressions, sum(Clicks) AS clicks,
  CAST(sum(Spent) AS DECIMAL(20,2)) AS spent, sum(Total_Conversion) AS conversions,
  sum(Approved_Conversion) AS approved,
  CAST(sum(Clicks) AS DOUBLE) / NULLIF(CAST(sum(Impressions) AS DOUBLE), 0) AS ctr,
  CAST(sum(Spent) AS DOUBLE) / NULLIF(CAST(sum(Clicks) AS DOUBLE), 0) AS cpc,
  CAST(sum(Total_Conversion) AS DOUBLE) / NULLIF(CAST(sum(Clicks) AS DOUBLE), 0) AS conversion_rate
FROM ({loaded}) GROUP BY {dims}
"""

# Dashboard metrics per campaign.
CAMPAIGN_KPIS_SQL = _KPIS.format(dims="xyz_campaign_id", loaded=STAGE_LOAD_SQL)

# Dashboard metrics per audience segment.
AUDIENCE_KPIS_SQL = _KPIS.format(dims="age, gender", loaded=STAGE_LOAD_SQL)

# Dashboard metrics per arrival day and campaign.
CAMPAIGN_DAILY_TREND_SQL = _KPIS.format(
    dims="day, xyz_campaign_id",
    loaded=f"SELECT CAST(file_arrived_at AS DATE) AS day, * FROM ({CLASSIFIED_SQL}) WHERE reason IS NULL")

# Stage file listing.
STAGE_LIST_SQL = """
SELECT file_path, count(*) AS lines, sum(octet_length(encode(line)) + 1) AS text_bytes,
  max(file_arrived_at) AS last_modified, file_path LIKE '%.gz' AS compressed
FROM ad_stage_lines GROUP BY file_path
"""

# Daily outcome monitor.
INGEST_DAILY_MONITOR_SQL = f"""
SELECT CAST(file_arrived_at AS DATE) AS day, COALESCE(reason, 'loaded') AS outcome,
  count(DISTINCT file_path) AS files, count(*) AS lines
FROM ({CLASSIFIED_SQL}) GROUP BY 1, 2
"""

# Versions of each ad, with their periods.
_AD_STATE = ("{a: xyz_campaign_id, b: fb_campaign_id, c: age, d: gender, e: interest, f: Impressions, g: Clicks, h: Spent,"
             " i: Total_Conversion, j: Approved_Conversion}")
AD_HISTORY_SQL = f"""
WITH loaded AS (SELECT *, {_AD_STATE}::VARCHAR AS state FROM ({CLASSIFIED_SQL}) WHERE reason IS NULL),
compared AS (SELECT *, LAG(state) OVER (PARTITION BY ad_id ORDER BY file_arrived_at, file_path, line_no) AS previous FROM loaded),
versions AS (SELECT * FROM compared WHERE previous IS DISTINCT FROM state)
SELECT ad_id, ROW_NUMBER() OVER w AS version, xyz_campaign_id, fb_campaign_id, age, gender, interest, Impressions, Clicks, Spent,
       Total_Conversion, Approved_Conversion, file_arrived_at AS valid_from, LEAD(file_arrived_at) OVER w AS valid_to,
       LEAD(1) OVER w IS NULL AS is_current
FROM versions WINDOW w AS (PARTITION BY ad_id ORDER BY file_arrived_at, file_path, line_no)
"""
