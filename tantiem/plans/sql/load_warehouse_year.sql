-- uses: both_facts
SELECT fact, DistAreaCodeKey, TypeOfRight, count(*) AS line_count,
    coalesce(sum(COLUMNS(['gross', 'commission', 'deductions', 'net'])), 0)
FROM both_facts
WHERE load_year = 2017
GROUP BY 1, 2, 3
