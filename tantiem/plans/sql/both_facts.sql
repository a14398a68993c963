-- The rows of both facts under common names.
-- uses: fact_payments, fact_reservations
SELECT 'payments' AS fact, load_year, DistKey, DistAreaCodeKey, TypeOfRight,
    AmountToDistribute AS gross, CommissionAmount AS commission, DeductAmountTot AS deductions,
    AmountDistributed AS net
FROM fact_payments
UNION ALL
SELECT 'reservations', load_year, DistKey, DistAreaCodeKey, NULL,
    AmountToReserve, CommissionAmount, NULL, AmountReserved
FROM fact_reservations
