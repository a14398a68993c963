-- uses: fact_payments, run_dates
WITH delays AS (
    SELECT *, (run_date - DateOfUse)::INTEGER AS delay
    FROM fact_payments JOIN run_dates USING (DistKey)
)
SELECT load_year, DistAreaCodeKey, count(*) AS line_count, avg(delay) AS mean_days,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_days,
    list(delay ORDER BY delay)[(9 * count(*) + 9) // 10] AS p90_days,
    coalesce(sum(AmountDistributed) FILTER (delay > 365), 0) AS late_amount
FROM delays
WHERE delay IS NOT NULL
GROUP BY load_year, DistAreaCodeKey
