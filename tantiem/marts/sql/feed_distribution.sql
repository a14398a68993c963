WITH runs AS (
    SELECT distributionkey AS DistKey, description AS DistDesc, ' (' || DistKey || ')' AS suffix,
        if(distributionymd BETWEEN 10000000 AND 99999999,
           try_strptime(distributionymd::VARCHAR, '%Y%m%d')::DATE, NULL) AS DistDate
    FROM code_lists
    WHERE kind = 'feed_distribution'
)
SELECT DistKey, DistDesc, DistDesc || suffix AS DistDescAndKey,
    DistDesc || ' -- ' || coalesce(DistDate::VARCHAR, '<Saknar datum>') || suffix
        AS DistDescWithDateAndKey,
    DistDate
FROM runs
