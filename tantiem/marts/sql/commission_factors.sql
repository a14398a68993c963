-- Decimal division is inexact in DuckDB, so the factor is rounded in whole numbers.
SELECT *,
    (commissionpercent::DECIMAL(9, 2) * 100)::HUGEINT AS taken,
    nullif(10000 - taken, 0) AS kept,
    sign(taken * kept) * ((2 * abs(taken) * 1000000000000 + abs(kept)) // (2 * abs(kept)))
        AS trillionths,
    (trillionths::DECIMAL(24, 0) * 0.000000000001)::DECIMAL(18, 12) AS comfact
FROM process_records
WHERE kind = 'commission'
