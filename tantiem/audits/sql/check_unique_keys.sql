WITH keyed (check_name, key, content) AS (
    SELECT kind, [load_year, if(kind = 'process', processkey, selectionkey)], to_json(source)
    FROM process_records AS source WHERE kind IN ('process', 'analogy')
    UNION ALL
    SELECT 'report_rows', [processkey, reportkey, reportrowkey], to_json(source)
    FROM report_rows AS source
    UNION ALL
    SELECT 'report_works', [processkey, reportkey, reportrowkey, workkey], to_json(source)
    FROM report_works AS source
    UNION ALL
    SELECT kind, [mdmdnr], to_json(source) FROM member_register AS source WHERE kind = 'member'
)
SELECT check_name, key[1] AS key1, key[2] AS key2, key[3] AS key3, key[4] AS key4,
    count(*) AS copies, count(DISTINCT content::VARCHAR) AS variants
FROM keyed
GROUP BY check_name, key
HAVING copies > 1
