"""DuckDB reference queries for `tillmart.plans.landing`, run against the input tables."""

_MANDATORY_COLUMNS = """['customer_id', 'store_id', 'product_name', 'sales_date', 'sales_person_id',
    'price', 'quantity', 'total_cost']"""
_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*),'

FILE_NAME = "string_split(file_path, '/')[-1]"
RELATIVE_PATH = "regexp_replace(file_path, '^sales_data/', '')"


def _split_fields(line: str) -> str:
    return f"""CASE WHEN regexp_full_match({line} || ',', '(?:{_FIELD_PATTERN})+') THEN [
        CASE WHEN starts_with(f, '"')
             THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END
        FOR f IN regexp_extract_all({line} || ',', '{_FIELD_PATTERN}', 1)] END"""


def _parse_integer(expr: str, sql_type: str) -> str:
    return f"TRY_CAST(nullif(regexp_extract({expr}, '^ *([+-]?[0-9]+) *$', 1), '') AS {sql_type})"


def _parse_amount(expr: str) -> str:
    number_expr = rf"regexp_extract({expr}, '^ *([+-]?[0-9]+(\.[0-9]+)?) *$', 1)"
    return f"TRY_CAST(nullif({number_expr}, '') AS DECIMAL(18,2))"


def _day(expr: str) -> str:
    date_expr = f"regexp_extract({expr}, '^ *([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}) *$', 1)"
    return f"CASE WHEN {date_expr} >= '0001' THEN TRY_CAST({date_expr} AS DATE) END"


# Shared CTEs: `files` (with validation status), `data_lines`, `parsed` and `conformed`.
LANDING_CTES = f"""
WITH header_lines AS (
    SELECT file_path, line_no AS header_no, line_text AS header_text,
           coalesce({_split_fields("line_text")}, []) AS names
    FROM (SELECT * FROM landing_lines WHERE trim(line_text, ' ') != ''
          QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY line_no) = 1)
    WHERE ends_with(file_path, '.csv')
), files AS (
    SELECT *, {FILE_NAME} AS file_name,
           CASE WHEN names IS NOT NULL
                THEN [m FOR m IN {_MANDATORY_COLUMNS} IF len([n FOR n IN names IF n = m]) != 1]
           END AS missing,
           [n FOR n IN names IF NOT list_contains({_MANDATORY_COLUMNS}, n)] AS extras,
           [i FOR i IN range(1, len(names) + 1) IF NOT list_contains({_MANDATORY_COLUMNS}, names[i])]
               AS extra_places,
           CASE WHEN NOT ends_with(file_path, '.csv') THEN 'bad_suffix'
                WHEN names IS NULL THEN 'empty'
                WHEN len(missing) > 0 THEN 'missing_columns' ELSE 'accepted' END AS status
    FROM landing_files LEFT JOIN header_lines USING (file_path)
    WHERE NOT ends_with(file_path, '/')
), data_lines AS (
    SELECT file_path, line_no, line_text, names, extra_places, {_split_fields("line_text")} AS fields
    FROM landing_lines JOIN files USING (file_path)
    WHERE status = 'accepted' AND line_no > header_no AND trim(line_text, ' ') != ''
), texts AS (
    SELECT *, [nullif(fields[list_position(names, m)], '') FOR m IN {_MANDATORY_COLUMNS}] AS t
    FROM data_lines
), typed AS (
    SELECT *, {_parse_integer("t[1]", "BIGINT")} AS customer_id, {_parse_integer("t[2]", "BIGINT")} AS store_id,
           t[3] AS product_name, {_day("t[4]")} AS sales_date,
           {_parse_integer("t[5]", "BIGINT")} AS sales_person_id, {_parse_amount("t[6]")} AS price,
           {_parse_integer("t[7]", "INTEGER")} AS quantity, {_parse_amount("t[8]")} AS total_cost,
           CASE WHEN len(extra_places) > 0 THEN coalesce(array_to_string(
               [fields[i] FOR i IN extra_places IF fields[i] != ''], ','), '')
           END AS additional_columns
    FROM texts
), parsed AS (
    SELECT *,
           CASE WHEN len(fields) != len(names) THEN NULL
                WHEN t[1] IS NOT NULL AND customer_id IS NULL THEN 'customer_id'
                WHEN t[2] IS NOT NULL AND store_id IS NULL THEN 'store_id'
                WHEN t[4] IS NOT NULL AND sales_date IS NULL THEN 'sales_date'
                WHEN t[5] IS NOT NULL AND sales_person_id IS NULL THEN 'sales_person_id'
                WHEN t[6] IS NOT NULL AND price IS NULL THEN 'price'
                WHEN t[7] IS NOT NULL AND quantity IS NULL THEN 'quantity'
                WHEN t[8] IS NOT NULL AND total_cost IS NULL THEN 'total_cost' END AS bad_column,
           CASE WHEN fields IS NULL THEN 'bad_quoting'
                WHEN len(fields) < len(names) THEN 'too_few_fields'
                WHEN len(fields) > len(names) THEN 'too_many_fields'
                WHEN bad_column IS NOT NULL THEN 'bad_value' END AS reason
    FROM typed
), conformed AS (
    SELECT * FROM parsed WHERE reason IS NULL
)"""

_SALE_COLUMNS = """file_path, line_no, customer_id, store_id, product_name, sales_date, sales_person_id,
    price, quantity, total_cost, additional_columns"""

MANIFEST = f"""
SELECT file_path, {RELATIVE_PATH} AS relative_path, {FILE_NAME} AS file_name, size_bytes,
       modified_at, ends_with(file_path, '.csv') AS is_csv,
       count(*) OVER (PARTITION BY {FILE_NAME}) AS same_name_files
FROM landing_files WHERE NOT ends_with(file_path, '/')
"""

FILE_STATUSES = f"""{LANDING_CTES}
SELECT file_path, status, array_to_string(missing, ',') AS missing_columns,
       array_to_string(extras, ',') AS extra_columns
FROM files
"""

HEADER_LAYOUTS = f"""{LANDING_CTES}
SELECT header_text, len(names)::INTEGER AS column_count, status = 'accepted' AS accepted,
       count(DISTINCT file_path) AS file_count,
       count(*) FILTER (line_no > header_no AND trim(line_text, ' ') != '') AS data_lines,
       min(modified_at) AS first_seen, max(modified_at) AS last_seen
FROM files JOIN landing_lines USING (file_path)
WHERE header_text IS NOT NULL GROUP BY ALL
"""

CONFORMED_SALES = f"{LANDING_CTES} SELECT {_SALE_COLUMNS} FROM conformed"

PERMISSIVE_SALES = f"""{LANDING_CTES}
SELECT {_SALE_COLUMNS}, reason IS NOT NULL AS damaged FROM parsed WHERE fields IS NOT NULL
"""

REJECTED_LINES = f"""{LANDING_CTES}
SELECT file_path, line_no, line_text, reason, bad_column FROM parsed WHERE reason IS NOT NULL
"""

EXTRA_VALUES = f"""{LANDING_CTES}
SELECT file_path, line_no, place::INTEGER AS column_position, names[place] AS column_name,
       nullif(fields[place], '') AS column_value
FROM (SELECT file_path, line_no, names, fields, unnest(extra_places) AS place FROM conformed)
"""

COLUMN_TYPES = rf"""{LANDING_CTES}, header_columns AS (
    SELECT file_path, unnest(range(1, len(names) + 1)) AS place, unnest(names) AS column_name
    FROM files WHERE status = 'accepted'
), cells AS (
    SELECT file_path, unnest(range(1, len(fields) + 1)) AS place, unnest(fields) AS cell
    FROM data_lines WHERE len(fields) = len(names)
)
SELECT file_path, place::INTEGER AS column_position, column_name, count(cell) AS filled_values,
       CASE count(cell) WHEN 0 THEN 'string'
            WHEN count({_parse_integer("cell", "INTEGER")}) THEN 'int'
            WHEN count({_parse_integer("cell", "BIGINT")}) THEN 'bigint'
            WHEN count_if(regexp_full_match(cell, ' *[+-]?[0-9]+(\.[0-9]+)? *')) THEN 'double'
            WHEN count({_day("cell")}) THEN 'date' ELSE 'string' END AS inferred_type
FROM header_columns LEFT JOIN (FROM cells WHERE cell != '') USING (file_path, place)
GROUP BY file_path, place, column_name
"""

MULTILINE_RECORDS = """
WITH marked AS (
    SELECT *, (strlen(line_text) - strlen(replace(line_text, '"', ''))) % 2 AS odd,
           (sum(odd) OVER (PARTITION BY file_path ORDER BY line_no) - odd) % 2 = 0 AS starts
    FROM landing_lines SEMI JOIN landing_files USING (file_path) WHERE ends_with(file_path, '.csv')
), placed AS (
    SELECT *, max(line_no) FILTER (starts) OVER (PARTITION BY file_path ORDER BY line_no)
        AS first_line_no
    FROM marked
)
SELECT file_path, first_line_no, max(line_no) AS last_line_no,
       string_agg(line_text, chr(10) ORDER BY line_no) AS record_text, sum(odd) % 2 = 0 AS complete
FROM placed GROUP BY file_path, first_line_no HAVING arg_min(odd, line_no) = 1
"""

DUPLICATE_FILES = f"""
WITH contents AS (
    SELECT file_path, modified_at, list(line_text ORDER BY line_no) AS content
    FROM landing_files JOIN landing_lines USING (file_path)
    WHERE ends_with(file_path, '.csv') GROUP BY ALL
), compared AS (
    SELECT *, first(file_path) OVER (PARTITION BY content ORDER BY modified_at, file_path)
        AS original_path
    FROM contents
)
SELECT file_path, original_path, len(content) AS line_count,
       {FILE_NAME} = string_split(original_path, '/')[-1] AS same_name
FROM compared WHERE file_path != original_path
"""

QUARANTINED_LINES = f"""{LANDING_CTES}
SELECT file_path, line_no, 'sales_data_error/' || {RELATIVE_PATH} AS error_path, status AS reason,
       line_text
FROM files LEFT JOIN landing_lines USING (file_path) WHERE status != 'accepted'
"""
