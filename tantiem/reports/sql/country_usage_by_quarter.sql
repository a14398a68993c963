-- uses: fact_payments
WITH usages AS (
    SELECT CountryOfUseCode, date_trunc('quarter', DateOfUse)::DATE AS quarter_start,
        ProcessKey, ReportKey, ReportRowKey, WorkKey,
        max(NumberOfUsesByWork) AS uses, max(DurationSecByWork) AS length,
        sum(AmountDistributed) AS money
    FROM fact_payments
    GROUP BY ALL
)
SELECT CountryOfUseCode, quarter_start, count(*) AS usages,
    coalesce(sum(uses), 0)::BIGINT AS plays,
    coalesce(sum(uses * length), 0)::BIGINT AS music_seconds,
    coalesce(sum(money), 0) AS net
FROM usages
GROUP BY CountryOfUseCode, quarter_start
