-- uses: stg_report_process, stg_completed_process
WITH due AS (
    SELECT payer.processkey, reportkey, reportrowkey, workkey, max(duration) AS duration
    FROM (FROM stg_report_process NATURAL JOIN stg_completed_process) AS payer
    JOIN report_works ON report_works.processkey = payer.ReportProcessKey
    WHERE reportkey IS NOT NULL AND reportrowkey IS NOT NULL AND workkey IS NOT NULL
    GROUP BY ALL
)
SELECT *
FROM due
ANTI JOIN payments USING (processkey, reportkey, reportrowkey, workkey)
ANTI JOIN reservations USING (processkey, reportkey, reportrowkey, workkey)
