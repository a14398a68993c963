WITH offenders (rule_name, bad_value) AS (
    SELECT 'duration', workduration
    FROM work_history
    WHERE kind = 'work' AND NOT (
        workduration[1:2] SIMILAR TO ' *[0-9]* *'
        AND workduration[4:5] SIMILAR TO ' *[0-9]* *'
        AND workduration[7:8] SIMILAR TO ' *[0-9]* *'
    )
    UNION ALL
    SELECT 'member_number', localsocietyaffnbr
    FROM holder_history
    WHERE kind = 'holder' AND localsocietyaffnbr NOT SIMILAR TO ' *[0-9]* *'
    UNION ALL
    SELECT 'birth_date', mdopnr::VARCHAR
    FROM member_register
    WHERE kind = 'member' AND rtrim(mdmdty, ' ') IN ('01', '03') AND mdopnr <> 0
        AND (mdopnr < 10000000 OR try_strptime(left(mdopnr::VARCHAR, 8), '%Y%m%d') IS NULL)
    UNION ALL
    SELECT 'feed_date', distributionymd::VARCHAR
    FROM code_lists
    WHERE kind = 'feed_distribution' AND distributionymd IS NOT NULL AND (
        distributionymd NOT BETWEEN 10000000 AND 99999999
        OR try_strptime(distributionymd::VARCHAR, '%Y%m%d') IS NULL
    )
    UNION ALL
    SELECT 'commission', commissionpercent::VARCHAR
    FROM process_records
    WHERE kind = 'commission' AND commissionpercent = 100
)
SELECT rule_name, bad_value, count(*) AS row_count FROM offenders GROUP BY ALL
