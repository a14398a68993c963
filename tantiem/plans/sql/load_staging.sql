-- uses: stg_commission, stg_deduction_shares, stg_report_process, stg_completed_process
-- uses: stg_report_rows, stg_report_works, stg_work_grade, stg_member
WITH counts (table_name, row_count, key_count) AS (
    SELECT 'stg_commission', count(*), count(DISTINCT [processkey])
    FROM stg_commission WHERE load_year = 2017
    UNION ALL
    SELECT 'stg_deduction_shares', count(*), count(DISTINCT (processkey, typeofright))
    FROM stg_deduction_shares WHERE load_year = 2017
    UNION ALL
    SELECT 'stg_report_process', count(*), count(DISTINCT [processkey])
    FROM stg_report_process WHERE load_year = 2017
    UNION ALL
    SELECT 'stg_completed_process', count(*), count(DISTINCT [processkey])
    FROM stg_completed_process WHERE load_year = 2017
    UNION ALL
    SELECT 'stg_report_rows', count(*), count(DISTINCT [processkey, reportkey, reportrowkey])
    FROM stg_report_rows WHERE load_year = 2017
    UNION ALL
    SELECT 'stg_report_works', count(*),
        count(DISTINCT [processkey, reportkey, reportrowkey, workkey])
    FROM stg_report_works WHERE load_year = 2017
    UNION ALL
    SELECT 'stg_work_grade', count(*), count(DISTINCT [iceworkkey]) FROM stg_work_grade
    UNION ALL
    SELECT 'stg_member', count(*), count(DISTINCT [MdlMedlemsnr]) FROM stg_member
)
SELECT *, row_count = key_count OR table_name NOT IN ('stg_work_grade', 'stg_member') AS accepted
FROM counts
