-- uses: fact_feed_payments, dim_mandate
WITH earnings AS (
    SELECT DistKey, MandateID, count(*) AS line_count, count(DISTINCT IceWorkKey) AS works,
        count(DISTINCT IceIPBaseKey) AS holders, coalesce(sum(AmountDistributed), 0) AS amount
    FROM fact_feed_payments
    GROUP BY DistKey, MandateID
)
SELECT DistKey, MandateID,
    (SELECT max(MandateName) FROM dim_mandate WHERE MandateId = earnings.MandateID) AS MandateName,
    line_count, works, holders, amount,
    amount::DOUBLE / nullif(sum(amount) OVER (PARTITION BY DistKey), 0)::DOUBLE AS share_of_run
FROM earnings
