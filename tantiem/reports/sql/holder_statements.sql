-- uses: fact_payments, dim_rights_holder
WITH statements AS (
    SELECT load_year, DistKey, IceIPBaseKey,
        (SELECT max(IPBaseName) FROM dim_rights_holder WHERE IPBaseKey = IceIPBaseKey)
            AS holder_name,
        count(*) AS line_count,
        count(DISTINCT IceWorkKey) AS works,
        coalesce(sum(AmountToDistribute), 0) AS gross,
        coalesce(sum(CommissionAmount), 0) AS commission,
        coalesce(sum(DeductAmountTot), 0) AS deductions,
        coalesce(sum(AmountDistributed), 0) AS net
    FROM fact_payments
    WHERE IceIPBaseKey IS NOT NULL AND DistKey IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT *, sum(net) OVER (PARTITION BY load_year, IceIPBaseKey ORDER BY DistKey) AS net_year_to_date
FROM statements
