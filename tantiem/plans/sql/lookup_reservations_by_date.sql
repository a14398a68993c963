-- uses: fact_reservations
WITH shown AS (
    SELECT load_year, ProcessKey, UsageKey, IceWorkKey, DateOfUse, SettledDate, AmountReserved
    FROM fact_reservations
)
SELECT 'used' AS lookup, * FROM shown WHERE DateOfUse BETWEEN '2016-01-01' AND '2016-06-30'
UNION ALL
SELECT 'settled', * FROM shown WHERE SettledDate BETWEEN '2017-01-01' AND '2017-06-30'
