-- uses: feed_work_map, feed_holder_map
SELECT distributionkey AS DistKey,
    rtrim(distributionareacode, ' ') AS DistAreaCodeKey,
    NULL::BIGINT AS DistCodeGroupKey,
    rtrim(distributioncode, ' ') AS DistCodeKey,
    processkey AS ProcessKey,
    reportkey AS ReportKey,
    reportrowkey AS ReportRowKey,
    feed_work_map.workkey AS IceWorkKey,
    ipbasekey AS IceIPBaseKey,
    ipnamekey AS IceIPNameKey,
    NULL::BIGINT AS CommissionTypeKey,
    rtrim(societycode, ' ') AS SocietyCode,
    rtrim(usagereportsocietycode, ' ') AS UsageReportSocietyCode,
    NULL::VARCHAR AS HelpSocietyCode,
    NULL::VARCHAR AS ProductionKey,
    NULL::VARCHAR AS CountryOfUseCode,
    rtrim(caecode, ' ') AS CAECode,
    NULL::VARCHAR AS TypeOfRight,
    feed_payments.workkey AS WorkKey,
    usagekey AS UsageKey,
    NULL::BIGINT AS CAR,
    NULL::DATE AS DateOfUse,
    NULL::VARCHAR AS CurrencyCode,
    numberofuses AS NumberOfUsesByWork,
    workduration AS DurationSecByWork,
    shareprc AS SharePrc,
    mandateid AS MandateID,
    NULL::DECIMAL(38, 4) AS AmountToDistribute,
    NULL::DECIMAL(38, 4) AS CommissionAmount,
    NULL::DECIMAL(5, 2) AS CommissionPercent,
    NULL::DECIMAL(38, 4) AS AmountAfterComission,
    NULL::DECIMAL(19, 4) AS DeductAmountTot,
    NULL::DECIMAL(38, 4) AS DeductAmountStip,
    NULL::DECIMAL(38, 4) AS DeductAmountMem,
    NULL::DECIMAL(38, 4) AS DeductAmountOther,
    amount AS AmountDistributed
FROM feed_payments
LEFT JOIN feed_work_map ON reference = if(
    length(feed_payments.workkey::VARCHAR) > 9, NULL, lpad(feed_payments.workkey::VARCHAR, 9, '0')
)
LEFT JOIN feed_holder_map ON veikey = ipkey
