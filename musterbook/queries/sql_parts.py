"""Shared SQL fragments in the DuckDB dialect."""

# Default hire and lookup sources, used unless a query defines its own.
LANDING_CTES = """
hire_rows AS (SELECT * FROM hired_employees),
department_rows AS (SELECT * FROM departments),
job_rows AS (SELECT * FROM jobs)"""

HIRE_TIME_EXPR = """
CASE WHEN regexp_full_match(
              datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z')
          AND NOT starts_with(datetime, '0000')
     THEN try_strptime(datetime, '%Y-%m-%dT%H:%M:%SZ') END"""

ENTRIES_CTES = f"""
parsed AS (SELECT *, {HIRE_TIME_EXPR} AS hire_date FROM hire_rows),
job_entries AS (
    SELECT DISTINCT h.id, name, hire_date, department, job
    FROM parsed h
    JOIN department_rows d ON d.id = h.department_id AND department IS NOT NULL
    LEFT JOIN job_rows j ON j.id = h.job_id),
department_entries AS (
    SELECT DISTINCT h.id, hire_date, department_id, department
    FROM parsed h
    JOIN department_rows d ON d.id = h.department_id AND department IS NOT NULL),
department_hires AS (
    SELECT DISTINCT id, hire_date, department_id FROM parsed
    WHERE hire_date IS NOT NULL AND department_id IS NOT NULL),
job_hires AS (
    SELECT DISTINCT id, hire_date, department_id, job_id FROM parsed
    WHERE hire_date IS NOT NULL AND department_id IS NOT NULL AND job_id IS NOT NULL)"""

WITH_ENTRIES = f"WITH RECURSIVE {LANDING_CTES}, {ENTRIES_CTES}"

QUARTER_COUNTS = ", ".join(
    f"count(*) FILTER (quarter(hire_date) = {quarter}) AS Q{quarter}"
    for quarter in (1, 2, 3, 4)
)

QUARTERLY_REPORT = f"""
SELECT department, job, {QUARTER_COUNTS}
FROM job_entries WHERE year(hire_date) = 2021 GROUP BY ALL"""

DEPARTMENT_REPORT = """
SELECT department_id AS dept_id, department, total_hires, mean_hires
FROM (SELECT department_id, department, count(*) AS total_hires
      FROM department_entries GROUP BY ALL)
JOIN (SELECT department_id, count(*) AS mean_hires
      FROM department_entries WHERE year(hire_date) = 2021 GROUP BY ALL) USING (department_id)
WHERE total_hires > mean_hires"""

_FIELD_PATTERN = r'"(?:[^"]|"")*"|[^",\r\n]*'

# Every uploaded record with its rejection ``reason`` and parsed fields ``f`` (null where empty).
VALIDATED_RECORDS_CTES = f"""
records AS (
    SELECT 'departments' AS object_name, 2 AS width, [1] AS integers, * FROM department_uploads
    UNION ALL SELECT 'jobs', 2, [1], * FROM job_uploads
    UNION ALL SELECT 'hired_employees', 5, [1, 4, 5], * FROM hire_uploads),
split AS (
    SELECT *, [CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE nullif(x, '') END
               FOR x IN regexp_extract_all(record_text || ',', '({_FIELD_PATTERN}),', 1)] AS f
    FROM records),
judged AS (
    SELECT *, CASE
        WHEN NOT regexp_full_match(record_text, '({_FIELD_PATTERN})(,({_FIELD_PATTERN}))*') THEN 'bad_quoting'
        WHEN len(f) <> width THEN 'field_count'
        WHEN list_bool_or([f[i] <> '' AND (NOT regexp_full_match(f[i], '[+-]?[0-9]+')
                                           OR try_cast(f[i] AS BIGINT) IS NULL)
                           FOR i IN integers]) THEN 'bad_integer'
        WHEN coalesce(f[1], '') = '' THEN 'missing_id' END AS reason
    FROM split),
good_hires AS (
    SELECT record_id, upload_date, try_cast(f[1] AS BIGINT) AS id, f[2] AS name, f[3] AS datetime,
           try_cast(f[4] AS BIGINT) AS department_id, try_cast(f[5] AS BIGINT) AS job_id
    FROM judged WHERE object_name = 'hired_employees' AND reason IS NULL)"""

# The landing tables after loading each object's latest fully valid upload.
LOADED_CTES = f"""
{VALIDATED_RECORDS_CTES},
accepted AS (
    SELECT object_name, max(upload_date) AS upload_date
    FROM (SELECT object_name, upload_date FROM judged GROUP BY ALL HAVING count(reason) = 0)
    GROUP BY ALL),
loaded AS (SELECT * FROM judged JOIN accepted USING (object_name, upload_date)),
hire_rows AS (
    SELECT * EXCLUDE (record_id, upload_date) FROM good_hires
    WHERE upload_date IN (SELECT upload_date FROM accepted WHERE object_name = 'hired_employees')),
department_rows AS (
    SELECT try_cast(f[1] AS BIGINT) AS id, f[2] AS department
    FROM loaded WHERE object_name = 'departments'),
job_rows AS (
    SELECT try_cast(f[1] AS BIGINT) AS id, f[2] AS job FROM loaded WHERE object_name = 'jobs')"""

SNAPSHOT_DATES_CTES = """
dates AS (
    SELECT snapshot_date,
           row_number() OVER (ORDER BY snapshot_date) AS position,
           lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date,
           lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date
    FROM (SELECT DISTINCT snapshot_date FROM hire_snapshots))"""

# All landing table and snapshot rows, each represented as a list of values cast to text.
CELLS_CTES = """
objects AS (SELECT unnest(['departments', 'jobs', 'hired_employees']) AS object_name),
live AS (
    SELECT 'departments' AS object_name, [id::TEXT, department] AS cells FROM departments
    UNION ALL SELECT 'jobs', [id::TEXT, job] FROM jobs
    UNION ALL SELECT 'hired_employees',
                     [id::TEXT, name, datetime, department_id::TEXT, job_id::TEXT]
              FROM hired_employees),
kept AS (
    SELECT 'departments' AS object_name, snapshot_date, [id::TEXT, department] AS cells
    FROM department_snapshots
    UNION ALL SELECT 'jobs', snapshot_date, [id::TEXT, job] FROM job_snapshots
    UNION ALL SELECT 'hired_employees', snapshot_date,
                     [id::TEXT, name, datetime, department_id::TEXT, job_id::TEXT]
              FROM hire_snapshots)"""
