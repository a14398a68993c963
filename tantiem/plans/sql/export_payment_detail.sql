-- uses: fact_payments, fact_feed_payments, dim_distribution, feed_distribution, dim_work, dim_area
-- uses: dim_rights_holder_name, dim_society, dim_country, dim_production, dim_mandate
WITH runs AS (
    SELECT 'main' AS feed, DistKey, DistDesc, DistDate FROM dim_distribution
    UNION ALL SELECT 'second', DistKey, DistDesc, DistDate FROM feed_distribution),
titles AS (
    SELECT 'main' AS feed, IceWorkKey, WorkTitle FROM dim_work
    UNION ALL SELECT 'second', workkey, label FROM catalogue_records WHERE kind = 'header'),
holder_names AS (
    SELECT 'main' AS feed, IPNameKey, IPInfoName FROM dim_rights_holder_name
    UNION ALL SELECT 'second', ipnamekey, label FROM catalogue_records WHERE kind = 'holder_name')
SELECT feed, load_year, DistKey,
    (SELECT max(DistDesc) FROM runs d WHERE d.feed = f.feed AND d.DistKey = f.DistKey) AS DistDesc,
    (SELECT max(DistDate) FROM runs d WHERE d.feed = f.feed AND d.DistKey = f.DistKey) AS DistDate,
    DistAreaCodeKey,
    (SELECT max(DistAreaDesc) FROM dim_area d WHERE d.DistAreaCodeKey = f.DistAreaCodeKey) AS DistAreaDesc,
    ProcessKey, UsageKey, IceWorkKey,
    (SELECT max(WorkTitle) FROM titles d WHERE d.feed = f.feed AND d.IceWorkKey = f.IceWorkKey) AS WorkTitle,
    IceIPBaseKey, IceIPNameKey,
    (SELECT max(IPInfoName) FROM holder_names d WHERE d.feed = f.feed AND IPNameKey = f.IceIPNameKey) AS IPInfoName,
    SocietyCode,
    (SELECT max(SocietyName) FROM dim_society d WHERE d.SocietyCode = f.SocietyCode) AS SocietyName,
    CountryOfUseCode,
    (SELECT max(CountryNameEng) FROM dim_country WHERE CountryCode = f.CountryOfUseCode) AS CountryNameEng,
    ProductionKey,
    (SELECT max(ProductionName) FROM dim_production d WHERE d.ProductionKey = f.ProductionKey) AS ProductionName,
    MandateID,
    (SELECT max(MandateName) FROM dim_mandate d WHERE d.MandateId = f.MandateID) AS MandateName,
    CAECode, TypeOfRight, DateOfUse, SharePrc, AmountToDistribute, CommissionAmount, DeductAmountTot,
    AmountDistributed
FROM (
    SELECT 'main' AS feed, * FROM fact_payments
    UNION ALL BY NAME SELECT 'second' AS feed, * FROM fact_feed_payments) f
