-- uses: stg_report_process
SELECT used.load_year, report_works.* EXCLUDE (load_year)
FROM report_works
JOIN (SELECT DISTINCT load_year, ReportProcessKey FROM stg_report_process) AS used
    ON ReportProcessKey = processkey
