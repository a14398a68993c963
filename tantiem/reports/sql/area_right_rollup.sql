-- uses: fact_payments
SELECT (3 - bit_count(grouping(load_year, DistAreaCodeKey, TypeOfRight)))::INTEGER AS depth,
    load_year, DistAreaCodeKey, TypeOfRight,
    count(*) AS line_count,
    coalesce(sum(AmountToDistribute), 0) AS gross,
    coalesce(sum(CommissionAmount), 0) AS commission,
    sum(DeductAmountStip) AS stipend_deduction,
    sum(DeductAmountMem) AS member_deduction,
    sum(DeductAmountOther) AS other_deduction,
    coalesce(sum(AmountDistributed), 0) AS net
FROM fact_payments
GROUP BY ROLLUP (load_year, DistAreaCodeKey, TypeOfRight)
HAVING line_count > 0
