-- Decimal division is inexact in DuckDB, so the shares are rounded in whole numbers.
WITH booked AS (
    SELECT load_year, processkey, rtrim(typeofright, ' ') AS right_type,
        (sum(deductamount) * 10000)::HUGEINT AS whole,
        list_transform([
            sum(deductamount) FILTER (deducttype = 3),
            sum(deductamount) FILTER (deducttype = 4),
            sum(deductamount) FILTER (deducttype NOT IN (3, 4))
        ], lambda part: coalesce(part, 0)) AS parts
    FROM process_records
    WHERE kind = 'deduction' AND processkey IS NOT NULL AND typeofright IS NOT NULL
    GROUP BY 1, 2, 3
), divided AS (
    SELECT *, list_transform(parts, lambda part:
        (sign(part) * sign(whole)
            * ((2 * abs(part * 10000)::HUGEINT * 1000000000000 + abs(whole)) // (2 * abs(whole)))
        )::DECIMAL(38, 0) * 0.000000000001
    ) AS shares
    FROM booked
    WHERE whole <> 0
)
SELECT load_year, processkey, right_type AS typeofright,
    parts[1] AS dedamstip, parts[2] AS dedammem, parts[3] AS dedamother,
    shares[1] AS dedamstipshare, shares[2] AS dedammemshare, shares[3] AS dedamothershare
FROM divided
