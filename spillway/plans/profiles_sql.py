"""Independent SQL (DuckDB dialect) stating what the profile jobs return."""

# Every request with its outcome and, when accepted, its typed fields.
CLASSIFIED_SQL = """
WITH e AS (
  SELECT request_id, received_at, json_valid(event) AS ok_event,
         CASE WHEN json_valid(event) THEN CAST(event AS JSON) END AS ev
  FROM profile_requests
), b AS (
  SELECT *, json_type(ev, '$.body') AS body_type FROM e
), p AS (
  SELECT *,
    CASE WHEN body_type IS NULL THEN ev
         WHEN body_type = 'VARCHAR' THEN (CASE WHEN json_valid(ev->>'body') THEN CAST(ev->>'body' AS JSON) END)
         ELSE ev->'body' END AS payload,
    COALESCE(body_type = 'VARCHAR' AND NOT json_valid(ev->>'body'), FALSE) AS bad_text
  FROM b
), f AS (
  SELECT *, CASE WHEN json_type(payload, '$.email') = 'VARCHAR' THEN payload->>'email' END AS email,
         COALESCE(json_type(payload) = 'OBJECT', FALSE) AS is_object
  FROM p
)
SELECT request_id, received_at,
  CASE WHEN NOT ok_event OR bad_text THEN 400 WHEN NOT is_object THEN 500
       WHEN email IS NULL OR email = '' THEN 400 ELSE 200 END AS status_code,
  CASE WHEN NOT ok_event OR bad_text THEN 'Invalid JSON format' WHEN NOT is_object THEN 'Request body must be a JSON object'
       WHEN email IS NULL OR email = '' THEN 'Email is required' END AS error,
  email,
  CASE WHEN json_type(payload, '$.name') IS NULL THEN 'Unknown' ELSE payload->>'name' END AS name,
  CASE WHEN json_type(payload, '$.phone') IS NULL THEN '' ELSE payload->>'phone' END AS phone,
  CASE WHEN json_type(payload, '$.address') IS NULL THEN '' ELSE payload->>'address' END AS address,
  CASE WHEN json_type(payload, '$.education') = 'OBJECT'
       THEN json_transform(payload->'education', '"MAP(VARCHAR, VARCHAR)"') ELSE MAP {} END AS education,
  CASE WHEN json_type(payload, '$.experience') = 'ARRAY'
       THEN json_transform(payload->'experience', '[{"company":"VARCHAR","role":"VARCHAR","duration":"VARCHAR"}]')
       ELSE [] END AS work_experience,
  CASE WHEN json_type(payload, '$.skills') IS NULL THEN []
       WHEN json_type(payload, '$.skills') = 'ARRAY' THEN json_transform(payload->'skills', '["VARCHAR"]')
       WHEN json_type(payload, '$.skills') = 'VARCHAR'
       THEN list_filter(list_transform(string_split(payload->>'skills', ','), lambda s: trim(s)), lambda s: s <> '')
  END AS skills,
  CASE WHEN json_type(payload, '$.jobRole') IS NULL THEN 'Data Scientist' ELSE payload->>'jobRole' END AS job_role,
  CASE WHEN json_type(payload, '$.jobLocation') IS NULL THEN 'India' ELSE payload->>'jobLocation' END AS job_location
FROM f
"""

_FIELDS = "name, phone, address, education, work_experience, skills, job_role, job_location"

# One typed profile per accepted request.
NORMALIZED_SQL = f"""
SELECT request_id, received_at, email, {_FIELDS} FROM ({CLASSIFIED_SQL}) WHERE status_code = 200
"""

_LOOKUP = """
  SELECT job_role, location AS job_location,
    list({'job_id': job_id, 'title': title, 'company': company, 'link': link, 'updated_at': updated_at} ORDER BY rn)
      AS jobs
  FROM (SELECT *, row_number() OVER (PARTITION BY job_role, location ORDER BY updated_at DESC, job_id) AS rn
        FROM job_postings)
  WHERE rn <= 10 GROUP BY 1, 2
"""

# Recommended openings per requested (role, location).
JOB_LOOKUP_SQL = f"""
SELECT p.job_role, p.job_location, COALESCE(l.jobs, []) AS jobs
FROM (SELECT DISTINCT job_role, job_location FROM ({NORMALIZED_SQL})) p
LEFT JOIN ({_LOOKUP}) l ON p.job_role = l.job_role AND p.job_location = l.job_location
"""

# One outcome per request.
OUTCOMES_SQL = f"""
SELECT c.request_id, c.status_code, c.error,
  CASE WHEN c.status_code = 200 THEN CAST(len(COALESCE(l.jobs, [])) AS INTEGER) END AS jobs_found
FROM ({CLASSIFIED_SQL}) c
LEFT JOIN ({_LOOKUP}) l ON c.job_role = l.job_role AND c.job_location = l.job_location
"""

_LATEST = f"""
  SELECT * FROM ({NORMALIZED_SQL})
  QUALIFY row_number() OVER (PARTITION BY email ORDER BY received_at DESC, request_id DESC) = 1
"""

# One stored profile per e-mail with its recommendations.
ENRICHMENT_STORE_SQL = f"""
SELECT s.email, s.request_id, s.received_at, s.name, s.phone, s.address, s.education, s.work_experience,
  s.skills, s.job_role, s.job_location, COALESCE(l.jobs, []) AS job_recommendations
FROM ({_LATEST}) s
LEFT JOIN ({_LOOKUP}) l ON s.job_role = l.job_role AND s.job_location = l.job_location
"""

# Complete experience entries per accepted request.
EXPERIENCE_ENTRIES_SQL = f"""
SELECT request_id, CAST(generate_subscripts(kept, 1) - 1 AS INTEGER) AS position,
  unnest(kept).company AS company, unnest(kept).role AS role, unnest(kept).duration AS duration
FROM (
  SELECT request_id, list_filter(work_experience, lambda e: e.company <> '' AND e.role <> '' AND e.duration <> '')
    AS kept
  FROM ({NORMALIZED_SQL})
)
"""

# People who submitted more than once.
RESUBMISSIONS_SQL = f"""
SELECT email, count(*) AS submissions, min(received_at) AS first_at, max(received_at) AS last_at,
  count(DISTINCT (name, phone, address, list_sort(map_entries(education)), work_experience, skills,
                  job_role, job_location)) > 1 AS changed
FROM ({NORMALIZED_SQL}) GROUP BY email HAVING count(*) >= 2
"""

# Stored profiles per skill.
SKILL_COUNTS_SQL = f"""
SELECT skill, count(*) AS profiles FROM (
  SELECT unnest(list_distinct(list_filter(list_transform(skills, lambda s: lower(trim(s))), lambda s: s <> '')))
    AS skill
  FROM ({_LATEST})
) GROUP BY skill
"""

# The store replayed day by day.
DAILY_SNAPSHOTS_SQL = f"""
WITH d AS (
  SELECT email, CAST(received_at AS DATE) AS day, count(*) AS n FROM ({NORMALIZED_SQL}) GROUP BY 1, 2
), m AS (
  SELECT *, min(day) OVER (PARTITION BY email) AS first_day FROM d
), g AS (
  SELECT day, sum(n) AS requests, count(*) FILTER (WHERE day = first_day) AS new_profiles,
    count(*) FILTER (WHERE day > first_day) AS updated_profiles
  FROM m GROUP BY day
)
SELECT day, CAST(requests AS BIGINT) AS requests, new_profiles, updated_profiles,
  CAST(sum(new_profiles) OVER (ORDER BY day) AS BIGINT) AS stored_profiles
FROM g
"""

# Profiles seeking each (role, location) against matching postings.
SUPPLY_DEMAND_SQL = f"""
SELECT d.job_role, d.job_location, d.profiles, COALESCE(s.postings, 0) AS postings,
  CAST(COALESCE(s.postings, 0) AS DOUBLE) / d.profiles AS postings_per_profile
FROM (SELECT job_role, job_location, count(*) AS profiles FROM ({_LATEST}) GROUP BY 1, 2) d
LEFT JOIN (SELECT job_role, location, count(*) AS postings FROM job_postings GROUP BY 1, 2) s
  ON d.job_role = s.job_role AND d.job_location = s.location
"""


def _escape_html(x: str) -> str:
    return (f"replace(replace(replace(replace(replace({x}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), "
            f"'\"', '&quot;'), '''', '&#x27;')")


# The recommendation e-mail of each accepted request with at least one job.
DIGEST_OUTBOX_SQL = f"""
WITH d AS (
  SELECT p.request_id, p.email AS recipient, p.name AS recipient_name,
    list_transform(l.jobs, lambda j: COALESCE(j.link, 'No link available')) AS links
  FROM ({NORMALIZED_SQL}) p JOIN ({_LOOKUP}) l ON p.job_role = l.job_role AND p.job_location = l.job_location
)
SELECT request_id, recipient, recipient_name, 'Your Job Recommendations' AS subject, links,
  '<html><body><p>Hello ' || COALESCE({_escape_html('recipient_name')}, '') || ',</p>'
  || '<p>Here are some job recommendations for you:</p><ul>'
  || array_to_string(list_transform(links, lambda k: '<li><a href="' || {_escape_html('k')} || '">'
                                                   || {_escape_html('k')} || '</a></li>'), '')
  || '</ul><p>Best of luck!</p></body></html>' AS html
FROM d
"""

# New openings per day for each stored profile.
DAILY_JOB_ALERTS_SQL = f"""
WITH days AS (SELECT DISTINCT CAST(updated_at AS DATE) AS day FROM job_postings),
stored AS (
  SELECT day, email, request_id, job_role, job_location FROM days JOIN ({NORMALIZED_SQL}) ON received_at < day
  QUALIFY row_number() OVER (PARTITION BY day, email ORDER BY received_at DESC, request_id DESC) = 1
)
SELECT day, email, request_id, count(*) AS new_jobs, list(job_id ORDER BY updated_at DESC, job_id)[:10] AS jobs
FROM stored s JOIN job_postings p ON s.job_role = p.job_role AND s.job_location = p.location AND CAST(p.updated_at AS DATE) = s.day
GROUP BY ALL
"""

# Requests connected by matches in two of name, email and phone.
PERSON_GROUPS_SQL = f"""
WITH RECURSIVE p AS (
  SELECT request_id, email AS given, NULLIF(NULLIF(lower(trim(name, ' ')), ''), 'unknown') AS name,
    NULLIF(lower(trim(email, ' ')), '') AS email, NULLIF(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS phone
  FROM ({NORMALIZED_SQL})
), m AS (
  SELECT a.request_id AS a, b.request_id AS b FROM p a JOIN p b ON a.name = b.name AND a.email = b.email
  UNION SELECT a.request_id, b.request_id FROM p a JOIN p b ON a.name = b.name AND a.phone = b.phone
  UNION SELECT a.request_id, b.request_id FROM p a JOIN p b ON a.email = b.email AND a.phone = b.phone
), reached AS (
  SELECT request_id AS a, request_id AS b FROM p
  UNION SELECT r.a, m.b FROM reached r JOIN m ON r.b = m.a
), g AS (SELECT a AS request_id, min(b) AS person_id FROM reached GROUP BY a)
SELECT request_id, person_id, count(*) OVER w AS requests, count(DISTINCT given) OVER w AS emails
FROM g JOIN p USING (request_id) WINDOW w AS (PARTITION BY person_id)
"""
