-- uses: fact_payments, dim_work
WITH earnings AS (
    SELECT load_year, DistAreaCodeKey, IceWorkKey,
        coalesce(sum(AmountDistributed), 0) AS net, count(DISTINCT IceIPBaseKey) AS holders
    FROM fact_payments
    WHERE IceWorkKey IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT load_year, DistAreaCodeKey,
    (row_number() OVER (
        PARTITION BY load_year, DistAreaCodeKey ORDER BY net DESC, IceWorkKey
    ))::INTEGER AS place,
    IceWorkKey, WorkTitle, net, holders
FROM earnings LEFT JOIN (SELECT DISTINCT IceWorkKey, WorkTitle FROM dim_work) USING (IceWorkKey)
QUALIFY place <= 10
