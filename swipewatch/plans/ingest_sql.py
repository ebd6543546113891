"""The ingestion jobs in plain SQL."""

from swipewatch.plans import common_sql as sql

_REQUIRED = {"Time": "time_seconds", "Amount": "amount", "Class": "class"} | {
    v.upper(): v for v in sql.COMPONENT_NAMES
}
_NAMES = str(list(_REQUIRED))

_CELLS = rf"""
fields AS (
    SELECT *, [regexp_replace(field, '^"(.*)"$', '\1')
        FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS texts
    FROM csv_lines
), layouts AS (
    SELECT file_name, column_name, list_position(texts, column_name) AS place
    FROM (SELECT DISTINCT file_name, unnest({_NAMES}) AS column_name FROM csv_lines)
    LEFT JOIN (SELECT * FROM fields WHERE line_no = 1) USING (file_name)
), cells AS (
    SELECT file_name, line_no, column_name, place, trim(texts[place], ' ') AS text,
        CASE WHEN regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END AS number
    FROM fields JOIN layouts USING (file_name) WHERE line_no > 1 AND line_text <> ''
)"""

_PIVOT = ", ".join(
    f"max(number) FILTER (column_name = '{name}') AS {alias}"
    for name, alias in _REQUIRED.items()
)

_CHECKED = f"""{_CELLS}, lines AS (
    SELECT file_name, line_no, bool_or(place IS NULL) AS lacks_columns,
        {sql.count("number IS NULL AND column_name LIKE 'V%'")}::INT AS null_components, {_PIVOT}
    FROM cells GROUP BY 1, 2
), checks AS (
    SELECT file_name, count(line_no) AS data_lines, missing_columns,
        count(line_no) FILTER (NOT {sql.VALID_TIME}) AS bad_time,
        count(line_no) FILTER (NOT {sql.VALID_AMOUNT}) AS bad_amount,
        count(line_no) FILTER (NOT {sql.VALID_CLASS}) AS bad_class,
        missing_columns + bad_time + bad_amount + bad_class = 0 AS accepted,
        {sql.FRAUD_COUNT} AS fraud, {sql.LEGIT_COUNT} AS legit, min(amount) AS min_amount, max(amount) AS max_amount
    FROM (SELECT file_name, {sql.count("place IS NULL")}::INT AS missing_columns FROM layouts GROUP BY 1)
    LEFT JOIN lines USING (file_name)
    GROUP BY file_name, missing_columns
)"""

INGEST_CSV_FILES = f"""
WITH {_CHECKED}
SELECT file_name, line_no, time_seconds, {sql.HOUR} AS hour_of_day, {sql.DAY} AS day, amount, class::INT AS class,
    {sql.COMPONENTS}
FROM lines JOIN checks USING (file_name) WHERE accepted"""

INGEST_CSV_WITH_QUARANTINE = f"""
WITH {_CHECKED}, judged AS (
    SELECT *, if(lacks_columns, 'missing_columns', coalesce({sql.REJECTION_REASON}, 'loaded')) AS status FROM lines
)
SELECT file_name, line_no, status, time_seconds, amount, class::INT AS class, {sql.HOUR} AS hour_of_day,
    {sql.DAY} AS day, null_components
FROM judged WHERE status = 'loaded'
UNION ALL BY NAME
SELECT file_name, line_no, status FROM judged WHERE status <> 'loaded'"""

CSV_FILE_CHECKS = f"WITH {_CHECKED} SELECT * FROM checks"

CSV_NULL_PROFILE = f"""
WITH {_CELLS}
SELECT file_name, column_name, count(line_no) AS data_lines, count(line_no) - count(number) AS null_count
FROM layouts LEFT JOIN cells USING (file_name, column_name) WHERE layouts.place IS NOT NULL GROUP BY 1, 2"""

TRANSACTION_NULL_PROFILE = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, count(*) AS total_rows, count(*) - count({name}) AS null_count "
    "FROM card_transactions"
    for name in [
        "id",
        "card_id",
        "time_seconds",
        "amount",
        "class",
        *sql.COMPONENT_NAMES,
    ]
)

FEED_DOMAIN_CHECKS = f"""
SELECT count(*) AS total_rows, {sql.count(sql.VALID)} AS valid_rows, {sql.count(f"NOT {sql.VALID_TIME}")} AS bad_time,
    {sql.count(f"NOT {sql.VALID_AMOUNT}")} AS bad_amount, {sql.count(f"NOT {sql.VALID_CLASS}")} AS bad_class
FROM {sql.MESSAGES}"""
