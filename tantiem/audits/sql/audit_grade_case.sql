WITH findings AS (
    SELECT DISTINCT iceworkkey, distributionkey, rtrim(localattributevalue, ' ') AS grade
    FROM work_history
    WHERE kind = 'attribute' AND localattributetype = 2 AND grade IN ('B', 'C', 'D', 'E')
        AND iceworkkey IS NOT NULL AND distributionkey IS NOT NULL
)
SELECT distributionkey, grade,
    count(DISTINCT iceworkkey) AS works,
    count(DISTINCT payments.iceworkkey) AS paid_works,
    count(payments.load_year) AS line_count,
    coalesce(sum(amount), 0) AS amount
FROM findings LEFT JOIN payments USING (iceworkkey, distributionkey)
GROUP BY distributionkey, grade
