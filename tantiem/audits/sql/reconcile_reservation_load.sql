-- uses: stg_report_process, stg_completed_process, stg_commission, process_terms
WITH traced AS (
    SELECT load_year, reservedamount,
        coalesce(approvedfordistribution IN (0, 1, 2, 5, 6, 7, 8, 9), false) AS is_reserved,
        is_reserved::INTEGER * (
            SELECT count(*)
            FROM process_terms AS terms
            JOIN report_rows AS reported ON reported.processkey = terms.ReportProcessKey
            WHERE terms.load_year = line.load_year AND terms.processkey = line.processkey
                AND reportkey = line.reportkey AND reportrowkey = line.reportrowkey
        ) AS yielded,
        EXISTS (FROM stg_report_process
            WHERE load_year = line.load_year AND processkey = line.processkey) AS has_process,
        EXISTS (FROM stg_completed_process
            WHERE load_year = line.load_year AND processkey = line.processkey) AS is_complete,
        EXISTS (FROM stg_commission
            WHERE load_year = line.load_year AND processkey = line.processkey) AS has_commission
    FROM reservations AS line
)
SELECT load_year,
    CASE WHEN NOT is_reserved THEN 'excluded'
        WHEN NOT has_process THEN 'no_process'
        WHEN NOT is_complete THEN 'not_complete'
        WHEN NOT has_commission THEN 'no_commission'
        WHEN yielded = 0 THEN 'no_report_row'
        WHEN yielded > 1 THEN 'multiplied'
        ELSE 'loaded'
    END AS outcome,
    count(*) AS source_lines,
    coalesce(sum(reservedamount), 0) AS source_amount,
    sum(yielded)::BIGINT AS fact_rows,
    coalesce(sum(reservedamount * yielded), 0) AS fact_amount
FROM traced
GROUP BY load_year, outcome
