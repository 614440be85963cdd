"""DuckDB reference queries for `tillmart.plans.ledger`, run against the input tables."""

from tillmart.plans.landing_sql import FILE_NAME, LANDING_CTES, RELATIVE_PATH

LATEST_ATTEMPTS = """(
    SELECT file_name, id AS latest_id, status AS latest_status FROM staging_ledger
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY id DESC) = 1
)"""

IN_FLIGHT_FILES = f"""
SELECT file_name, count(*) AS open_attempts, min(created_date) AS first_opened
FROM staging_ledger
WHERE status = 'A'
  AND file_name IN (SELECT {FILE_NAME} FROM landing_files WHERE ends_with(file_path, '.csv'))
GROUP BY file_name
"""

FILE_STATES = f"""
WITH states AS (
    SELECT file_name, latest_id, latest_status AS status, count(*) AS attempts,
           min(created_date) AS first_opened, max(updated_date) AS last_closed,
           file_name IN (SELECT {FILE_NAME} FROM landing_files WHERE NOT ends_with(file_path, '/'))
               AS in_landing
    FROM staging_ledger JOIN {LATEST_ATTEMPTS} USING (file_name)
    GROUP BY file_name, latest_id, latest_status
)
SELECT *, coalesce(status = 'A', false) AND NOT in_landing AS lost FROM states
"""

CLOSED_LEDGER = f"""{LANDING_CTES}
SELECT id, file_name, file_location, created_date,
       CASE WHEN loaded THEN TIMESTAMP '2025-06-02 02:00:00' ELSE updated_date END AS updated_date,
       CASE WHEN loaded THEN 'I' ELSE status END AS status
FROM (SELECT *, file_name IN (SELECT file_name FROM files WHERE files.status = 'accepted') AS loaded
      FROM staging_ledger)
"""

FILE_DESTINATIONS = f"""
SELECT file_path,
       CASE WHEN latest_status = 'I' THEN 'sales_data_processed/' || {RELATIVE_PATH}
            ELSE file_path END AS current_path,
       coalesce(latest_status = 'I', false) AS moved, count(line_no) AS line_count
FROM landing_files LEFT JOIN {LATEST_ATTEMPTS} ON file_name = {FILE_NAME}
LEFT JOIN landing_lines USING (file_path)
WHERE NOT ends_with(file_path, '/') GROUP BY ALL
"""
