-- The processes of both feeds under their dimension's column names.
SELECT kind,
    processkey AS ProcessKey,
    distributionkey AS DistKey,
    if(kind = 'process', rtrim(distributionareacode, ' '), NULL) AS DistAreaCodeKey,
    if(kind = 'process', distributioncodegroup, NULL) AS DistCodeGroupKey,
    distributioncodegroupdescriptionswe AS DistCodeGroupDesc,
    distributioncodegroupfromdate AS DCGFromDate,
    distributioncodegrouptodate AS DCGToDate,
    rtrim(distributionphase, ' ') AS DistPhase,
    rtrim(distributionstatus, ' ') AS DistStatus,
    if(kind = 'process', distcomment, NULL) AS DistComment
FROM process_records
