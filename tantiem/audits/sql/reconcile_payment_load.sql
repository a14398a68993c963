-- uses: stg_report_process, stg_completed_process, stg_commission, process_terms
WITH traced AS (
    SELECT load_year, amount,
        (SELECT count(*)
         FROM process_terms AS terms
         JOIN report_rows AS reported ON reported.processkey = terms.ReportProcessKey
         JOIN report_works AS listed ON listed.processkey = terms.ReportProcessKey
            AND listed.reportkey = reported.reportkey
            AND listed.reportrowkey = reported.reportrowkey
         WHERE terms.load_year = line.load_year AND terms.processkey = line.processkey
            AND listed.reportkey = line.reportkey AND listed.reportrowkey = line.reportrowkey
            AND listed.workkey = line.workkey
        ) AS yielded,
        EXISTS (FROM stg_report_process
            WHERE load_year = line.load_year AND processkey = line.processkey) AS has_process,
        EXISTS (FROM stg_completed_process
            WHERE load_year = line.load_year AND processkey = line.processkey) AS is_complete,
        EXISTS (FROM stg_commission
            WHERE load_year = line.load_year AND processkey = line.processkey) AS has_commission,
        EXISTS (
            FROM stg_report_process AS route
            JOIN report_rows AS reported ON reported.processkey = route.ReportProcessKey
            WHERE route.load_year = line.load_year AND route.processkey = line.processkey
                AND reportkey = line.reportkey AND reportrowkey = line.reportrowkey
        ) AS has_row
    FROM payments AS line
)
SELECT load_year,
    CASE WHEN NOT has_process THEN 'no_process'
        WHEN NOT is_complete THEN 'not_complete'
        WHEN NOT has_commission THEN 'no_commission'
        WHEN NOT has_row THEN 'no_report_row'
        WHEN yielded = 0 THEN 'no_report_work'
        WHEN yielded > 1 THEN 'multiplied'
        ELSE 'loaded'
    END AS outcome,
    count(*) AS source_lines,
    coalesce(sum(amount), 0) AS source_amount,
    sum(yielded)::BIGINT AS fact_rows,
    coalesce(sum(amount * yielded), 0) AS fact_amount
FROM traced
GROUP BY load_year, outcome
