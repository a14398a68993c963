-- Every combination of a completed process, its commission and the process it reports through.
-- uses: stg_completed_process, stg_commission, stg_report_process
SELECT *
FROM stg_completed_process NATURAL JOIN stg_commission NATURAL JOIN stg_report_process
