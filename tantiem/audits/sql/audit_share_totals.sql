SELECT processkey, usagekey, count(*) AS line_count,
    coalesce(sum(if(amount < 0, -shareprc, shareprc)), 0) AS paid_share,
    coalesce(sum(reservedshare), 0) AS reserved_share,
    100 - paid_share - reserved_share AS gap
FROM (FROM payments UNION ALL BY NAME FROM reservations)
WHERE processkey IS NOT NULL AND usagekey IS NOT NULL
GROUP BY processkey, usagekey
HAVING abs(gap) > 0.01
