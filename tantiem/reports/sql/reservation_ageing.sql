-- uses: fact_reservations, run_dates
WITH aged AS (
    SELECT *, DATE '2017-06-30' - run_date AS age
    FROM fact_reservations LEFT JOIN run_dates USING (DistKey)
    WHERE coalesce(SettledDate > DATE '2017-06-30', true) AND coalesce(age >= 0, true)
)
SELECT DistAreaCodeKey, ApprovedForDistributionKey,
    CASE WHEN age > 1095 THEN '1096+' WHEN age > 365 THEN '366-1095' WHEN age > 90 THEN '91-365'
        WHEN age >= 0 THEN '0-90' ELSE 'unknown'
    END AS age_band,
    count(*) AS line_count,
    coalesce(sum(AmountReserved), 0) AS reserved,
    coalesce(sum(AmountToReserve), 0) AS gross
FROM aged
GROUP BY 1, 2, 3
