-- uses: stg_report_process
SELECT used.load_year, processkey, reportkey, reportrowkey,
    rtrim(countryofuse, ' ') AS countryofuse, dateofuse
FROM report_rows
JOIN (SELECT DISTINCT load_year, ReportProcessKey FROM stg_report_process) AS used
    ON ReportProcessKey = processkey
