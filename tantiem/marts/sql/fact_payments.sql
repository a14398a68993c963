-- uses: matched_payments, stg_deduction_shares
WITH lines AS (
    SELECT * REPLACE (rtrim(typeofright, ' ') AS typeofright),
        amount::DECIMAL(38, 4) + deductamount AS before_deduction,
        round(before_deduction * comfact, 4) AS commission
    FROM matched_payments
), split AS (
    SELECT *, list_transform([dedamstipshare, dedammemshare, dedamothershare],
        lambda share: coalesce(round(deductamount * share, 4), 0)) AS parts
    FROM lines LEFT JOIN stg_deduction_shares USING (load_year, processkey, typeofright)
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
    iceipbasekey AS IceIPBaseKey,
    iceipnamekey AS IceIPNameKey,
    commisiontype AS CommissionTypeKey,
    rtrim(societycode, ' ') AS SocietyCode,
    rtrim(usagereportsocietycode, ' ') AS UsageReportSocietyCode,
    rtrim(helpsocietycode, ' ') AS HelpSocietyCode,
    rtrim(selectiontype, ' ') || '-' || localprodkey AS ProductionKey,
    rtrim(countryofuse, ' ') AS CountryOfUseCode,
    rtrim(caecode, ' ') AS CAECode,
    typeofright AS TypeOfRight,
    workkey AS WorkKey,
    usagekey AS UsageKey,
    car AS CAR,
    if(dateofuse >= '1990-01-01', dateofuse::DATE, NULL) AS DateOfUse,
    rtrim(currency, ' ') AS CurrencyCode,
    numberofuses AS NumberOfUsesByWork,
    duration AS DurationSecByWork,
    shareprc AS SharePrc,
    before_deduction + commission AS AmountToDistribute,
    commission AS CommissionAmount,
    commissionpercent AS CommissionPercent,
    before_deduction AS AmountAfterCommission,
    deductamount AS DeductAmountTot,
    parts[1] AS DeductAmountStip,
    parts[2] AS DeductAmountMem,
    parts[3] AS DeductAmountOther,
    amount AS AmountDistributed
FROM split
