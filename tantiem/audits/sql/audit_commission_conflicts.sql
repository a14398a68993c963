-- uses: commission_factors
WITH conflicts AS (
    SELECT load_year, processkey,
        min(commissionpercent) AS lowest_percent,
        max(commissionpercent) AS highest_percent,
        max(comfact) - min(comfact) AS factor_gap
    FROM commission_factors
    WHERE processkey IS NOT NULL AND commissionpercent <> 100
    GROUP BY load_year, processkey
    HAVING count(DISTINCT commissionpercent) > 1
)
SELECT load_year, processkey, lowest_percent, highest_percent,
    count(payments.processkey) AS line_count,
    coalesce(round(sum(amount + deductamount) * factor_gap, 4), 0) AS commission_at_stake
FROM conflicts LEFT JOIN payments USING (load_year, processkey)
GROUP BY load_year, processkey, lowest_percent, highest_percent, factor_gap
