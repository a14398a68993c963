-- uses: both_facts
WITH units AS (
    SELECT load_year, unnest(['payments', 'reservations']) AS fact
    FROM (SELECT load_year FROM payments UNION SELECT load_year FROM reservations)
)
SELECT load_year, fact, 1 AS attempt,
    count(both_facts.fact) AS row_count, coalesce(sum(net), 0) AS amount
FROM units LEFT JOIN both_facts USING (load_year, fact)
GROUP BY load_year, fact
