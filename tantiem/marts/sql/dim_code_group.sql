-- uses: dim_process
SELECT DistCodeGroupKey,
    max(DistCodeGroupDesc) AS DistCodeGroupDesc,
    max(DistCodeGroupDesc || ' (' || DistCodeGroupKey || ')') AS DistCodeGroupDescAndKey
FROM dim_process
GROUP BY DistCodeGroupKey
