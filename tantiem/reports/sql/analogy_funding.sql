-- uses: stg_report_process, matched_payments
WITH analogies AS (
    SELECT DISTINCT *,
        (SELECT min(load_year) FROM report_rows WHERE processkey = ReportProcessKey) AS report_year
    FROM stg_report_process
    WHERE processkey <> ReportProcessKey
)
SELECT load_year, processkey, ReportProcessKey, report_year,
    load_year - report_year AS years_back,
    count(reportkey) AS line_count,
    count(DISTINCT iceworkkey) AS works,
    coalesce(sum(amount), 0) AS net
FROM analogies LEFT JOIN matched_payments USING (load_year, processkey, ReportProcessKey)
GROUP BY 1, 2, 3, 4
