-- uses: both_facts, dim_distribution, dim_area
WITH placed AS (
    SELECT *,
        (SELECT max(DistEventKey) FROM dim_distribution WHERE DistKey = line.DistKey) AS payout,
        (SELECT max(DistAreaGroupDesc) FROM dim_area WHERE DistAreaCodeKey = line.DistAreaCodeKey)
            AS area_group
    FROM both_facts AS line
)
SELECT coalesce(payout, -1) AS DistEventKey,
    coalesce(area_group, 'Övriga') AS DistAreaGroupDesc,
    count(DISTINCT DistKey) AS runs,
    coalesce(sum(net) FILTER (fact = 'payments'), 0) AS paid,
    coalesce(sum(net) FILTER (fact = 'reservations'), 0) AS reserved,
    coalesce(sum(commission), 0) AS commission
FROM placed
GROUP BY 1, 2
