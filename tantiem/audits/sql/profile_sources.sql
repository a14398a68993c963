-- Numbers are ordered as numbers. Texts, dates and timestamps are in order as they are written.
WITH delivered AS (
    SELECT 'payments' AS table_name, * FROM payments
    UNION ALL BY NAME SELECT 'reservations' AS table_name, * FROM reservations
    UNION ALL BY NAME SELECT 'report_rows' AS table_name, * FROM report_rows
    UNION ALL BY NAME SELECT 'report_works' AS table_name, * FROM report_works
    UNION ALL BY NAME SELECT 'report_productions' AS table_name, * FROM report_productions
    UNION ALL BY NAME SELECT 'process_records' AS table_name, * FROM process_records
    UNION ALL BY NAME SELECT 'work_history' AS table_name, * FROM work_history
    UNION ALL BY NAME SELECT 'holder_history' AS table_name, * FROM holder_history
    UNION ALL BY NAME SELECT 'member_register' AS table_name, * FROM member_register
    UNION ALL BY NAME SELECT 'feed_payments' AS table_name, * FROM feed_payments
    UNION ALL BY NAME SELECT 'catalogue_records' AS table_name, * FROM catalogue_records
    UNION ALL BY NAME SELECT 'code_lists' AS table_name, * FROM code_lists
), typed AS (
    SELECT table_name, kind, load_year, {
        'type': typeof(COLUMNS(* EXCLUDE (table_name, kind, load_year))),
        'text': COLUMNS(* EXCLUDE (table_name, kind, load_year))::VARCHAR
    }
    FROM delivered
), cells AS (
    UNPIVOT typed ON COLUMNS(* EXCLUDE (table_name, kind, load_year))
    INTO NAME column_name VALUE cell
), counted AS (
    SELECT table_name, kind, load_year, column_name, cell.text AS text,
        if(cell.type = 'TIMESTAMP', split_part(cell.text, '.', 1), cell.text) AS shown,
        if(
            -- The feed's durations are numbers, but share their name with the works' texts.
            cell.type = 'VARCHAR' AND (table_name, column_name) <> ('feed_payments', 'workduration'),
            NULL, try_cast(cell.text AS DECIMAL(38, 4))
        ) AS number,
        count(*) AS copies
    FROM cells
    GROUP BY ALL
)
SELECT table_name, kind, load_year, column_name,
    sum(copies)::BIGINT AS row_count,
    sum(if(text IS NULL, copies, 0))::BIGINT AS null_count,
    sum(if(trim(text, ' ') = '', copies, 0))::BIGINT AS blank_count,
    count(text) AS distinct_values,
    any_value(shown ORDER BY number, text) AS min_value,
    any_value(shown ORDER BY number DESC, text DESC) AS max_value,
    any_value(shown ORDER BY copies DESC, number, text) AS top_value,
    max(if(text IS NULL, 0, copies)) AS top_count
FROM counted
GROUP BY table_name, kind, load_year, column_name
QUALIFY max(distinct_values) OVER (PARTITION BY table_name, kind, column_name) > 0
