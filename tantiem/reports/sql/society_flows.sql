-- uses: fact_payments, dim_society
WITH flows AS (
    SELECT load_year, UsageReportSocietyCode AS from_society, SocietyCode AS to_society,
        count(*) AS line_count, coalesce(sum(AmountDistributed), 0) AS amount
    FROM fact_payments
    GROUP BY 1, 2, 3
)
SELECT flow.load_year, flow.from_society, flow.to_society,
    (SELECT max(SocietyName) FROM dim_society WHERE SocietyCode = flow.from_society) AS from_name,
    (SELECT max(SocietyName) FROM dim_society WHERE SocietyCode = flow.to_society) AS to_name,
    flow.line_count, flow.amount,
    if(flow.from_society IS NULL OR flow.to_society IS NULL, NULL,
       flow.amount - coalesce(back.amount, 0)) AS balance
FROM flows AS flow
LEFT JOIN flows AS back ON back.load_year = flow.load_year
    AND back.from_society = flow.to_society AND back.to_society = flow.from_society
