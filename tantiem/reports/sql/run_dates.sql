SELECT distributionkey AS DistKey, max(distributiondate)::DATE AS run_date
FROM code_lists
WHERE kind = 'distribution'
GROUP BY distributionkey
