-- uses: fact_payments
SELECT IceIPBaseKey, load_year, coalesce(sum(AmountDistributed), 0) AS earned
FROM fact_payments
WHERE IceIPBaseKey IS NOT NULL
GROUP BY IceIPBaseKey, load_year
