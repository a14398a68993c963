WITH lines AS (
    SELECT load_year, processkey, rtrim(typeofright, ' ') AS typeofright,
        coalesce(sum(deductamount), 0) AS on_lines
    FROM payments
    GROUP BY 1, 2, 3
), ledger AS (
    SELECT load_year, processkey, rtrim(typeofright, ' ') AS typeofright,
        coalesce(sum(deductamount), 0) AS in_ledger,
        sum(deductamount) FILTER (deducttype IS NULL) AS without_type
    FROM process_records
    WHERE kind = 'deduction'
    GROUP BY 1, 2, 3
)
SELECT load_year, processkey, typeofright,
    coalesce(on_lines, 0) AS withheld,
    coalesce(in_ledger, 0) AS booked,
    coalesce(without_type, 0) AS untyped,
    withheld - booked AS difference,
    CASE WHEN in_ledger IS NULL THEN 'no_ledger'
        WHEN on_lines IS NULL THEN 'no_payments'
        WHEN booked = 0 THEN 'zero_ledger'
        WHEN untyped <> 0 THEN 'untyped'
        WHEN difference <> 0 THEN 'differs'
        ELSE 'agrees'
    END AS finding
FROM lines FULL JOIN ledger USING (load_year, processkey, typeofright)
WHERE processkey IS NOT NULL AND typeofright IS NOT NULL
