-- uses: fact_payments, fact_reservations, dimension_keys
WITH used (column_name, table_name, key_value, money) AS (
    SELECT 'ProductionKey', 'dim_production', ProductionKey, AmountDistributed FROM fact_payments
    UNION ALL
    SELECT 'DistKey', 'dim_distribution', DistKey, AmountDistributed FROM fact_payments
    UNION ALL
    SELECT 'IceWorkKey', 'dim_work', IceWorkKey, AmountDistributed FROM fact_payments
    UNION ALL
    SELECT 'IceIPBaseKey', 'dim_rights_holder', IceIPBaseKey, AmountDistributed FROM fact_payments
    UNION ALL
    SELECT 'IceIPNameKey', 'dim_rights_holder_name', IceIPNameKey, AmountDistributed
    FROM fact_payments
    UNION ALL
    SELECT 'CountryOfUseCode', 'dim_country', CountryOfUseCode, AmountDistributed FROM fact_payments
    UNION ALL
    SELECT 'ApprovedForDistributionKey', 'dim_reservation_approval', ApprovedForDistributionKey,
        AmountReserved
    FROM fact_reservations
)
SELECT column_name, key_value, count(*) AS fact_rows, coalesce(sum(money), 0) AS amount
FROM used ANTI JOIN dimension_keys USING (table_name, key_value)
GROUP BY column_name, key_value
