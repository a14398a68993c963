-- uses: process_terms
WITH lines AS (
    SELECT *, round(reservedamount::DECIMAL(38, 4) * comfact, 4) AS commission
    FROM reservations
    JOIN process_terms USING (load_year, processkey)
    JOIN (SELECT * EXCLUDE (load_year) RENAME (processkey AS ReportProcessKey) FROM report_rows)
        USING (ReportProcessKey, reportkey, reportrowkey)
    WHERE approvedfordistribution IN (0, 1, 2, 5, 6, 7, 8, 9)
)
SELECT load_year,
    distributionkey AS DistKey,
    distributionareacode AS DistAreaCodeKey,
    distributioncodegroupcode AS DistCodeGroupKey,
    rtrim(distributioncode, ' ') AS DistCodeKey,
    processkey AS ProcessKey,
    reportkey AS ReportKey,
    reportrowkey AS ReportRowKey,
    iceworkkey AS IceWorkKey,
    commtype AS CommissionTypeKey,
    rtrim(countryofuse, ' ') AS CountryOfUseCode,
    approvedfordistribution AS ApprovedForDistributionKey,
    resstatus AS ResStatusKey,
    workkey AS WorkKey,
    usagekey AS UsageKey,
    if(dateofuse >= '1990-01-01', dateofuse::DATE, NULL) AS DateOfUse,
    nullif(settledtimestp, TIMESTAMP '0001-01-01')::DATE AS SettledDate,
    reservedshare AS ReservedSharePrc,
    reservedamount + commission AS AmountToReserve,
    commission AS CommissionAmount,
    commissionpercent AS CommissionPercent,
    reservedamount AS AmountReserved
FROM lines
