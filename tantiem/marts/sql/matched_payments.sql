-- Payment lines with every combination of matching terms, report rows and reported works.
-- uses: process_terms
SELECT *
FROM payments
JOIN process_terms USING (load_year, processkey)
JOIN (SELECT * EXCLUDE (load_year) RENAME (processkey AS ReportProcessKey) FROM report_rows)
    USING (ReportProcessKey, reportkey, reportrowkey)
JOIN (SELECT * EXCLUDE (load_year) RENAME (processkey AS ReportProcessKey) FROM report_works)
    USING (ReportProcessKey, reportkey, reportrowkey, workkey)
