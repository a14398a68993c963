-- uses: fact_payments
WITH grades AS (
    SELECT iceworkkey AS graded_work, distributionkey AS graded_in,
        max(if(localattributevalue SIMILAR TO '[bcde] *', localattributevalue[1], 'a')) AS grade
    FROM work_history
    WHERE kind = 'attribute' AND localattributetype = 2 AND distributionkey IS NOT NULL
    GROUP BY 1, 2
), graded AS (
    SELECT *,
        (SELECT arg_max(grade, graded_in) FROM grades
         WHERE graded_work = IceWorkKey AND graded_in <= DistKey) AS at_the_time,
        (SELECT arg_max(grade, graded_in) FROM grades WHERE graded_work = IceWorkKey) AS latest
    FROM fact_payments
)
SELECT load_year, coalesce(at_the_time, 'a') AS grade_then, coalesce(latest, 'a') AS grade_now,
    count(*) AS line_count, count(DISTINCT IceWorkKey) AS works,
    coalesce(sum(AmountDistributed), 0) AS net
FROM graded
GROUP BY 1, 2, 3
