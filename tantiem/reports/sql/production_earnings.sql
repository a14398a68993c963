-- uses: fact_payments, dim_production
WITH productions AS (
    SELECT ProductionKey, max(ProductionName) AS production_name,
        max(ProductionMusicDurationSec) AS music_seconds
    FROM dim_production
    GROUP BY ProductionKey
)
SELECT ProductionKey, production_name, music_seconds,
    count(*) AS line_count,
    count(DISTINCT IceWorkKey) AS works,
    count(DISTINCT (ReportKey, ReportRowKey)) AS showings,
    coalesce(sum(AmountDistributed), 0) AS net,
    if(music_seconds > 0, net::DOUBLE * 60 / music_seconds, NULL) AS net_per_minute
FROM fact_payments LEFT JOIN productions USING (ProductionKey)
WHERE ProductionKey IS NOT NULL
GROUP BY 1, 2, 3
