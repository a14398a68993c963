WITH paid AS (
    SELECT iceworkkey, iceipbasekey, count(*) AS lines, sum(amount) AS money
    FROM payments
    WHERE iceworkkey IS NOT NULL AND iceipbasekey IS NOT NULL
    GROUP BY ALL
), registered AS (
    SELECT workkey AS iceworkkey, ipbasekey AS iceipbasekey, coalesce(sum(shareprc), 0) AS owned
    FROM catalogue_records
    WHERE kind = 'work_share' AND workkey IS NOT NULL AND ipbasekey IS NOT NULL
    GROUP BY ALL
)
SELECT iceworkkey, iceipbasekey,
    if(owned IS NULL, 'paid_not_registered', 'registered_not_paid') AS finding,
    coalesce(lines, 0) AS line_count,
    coalesce(money, 0) AS amount,
    coalesce(owned, 0) AS registered_share,
    sum(owned) OVER work AS work_share_total
FROM paid FULL JOIN registered USING (iceworkkey, iceipbasekey)
WINDOW work AS (PARTITION BY iceworkkey)
QUALIFY (lines IS NULL OR owned IS NULL)
    AND count(lines) OVER work > 0 AND count(owned) OVER work > 0
