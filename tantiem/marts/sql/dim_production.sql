WITH last_deliveries AS (
    SELECT productionname, totalmusicduration, distributionkey,
        rtrim(selecttype, ' ') || '-' || localprodkey AS ProductionKey
    FROM report_productions JOIN report_rows USING (processkey, reportkey, reportrowkey)
    WHERE localprodkey IS NOT NULL
    QUALIFY processkey = max(processkey)
        OVER (PARTITION BY rtrim(selecttype, ' '), localprodkey, reportkey, reportrowkey)
)
SELECT ProductionKey,
    max(productionname) AS ProductionName,
    max(productionname || ' (' || ProductionKey || ')') AS ProductionNameAndKey,
    max(totalmusicduration) AS ProductionMusicDurationSec
FROM last_deliveries
SEMI JOIN (FROM code_lists WHERE kind = 'event_link') USING (distributionkey)
GROUP BY ProductionKey
UNION ALL
SELECT DISTINCT rtrim(selectiontype, ' ') || '-0', 'Ingen produktion', 'Ingen produktion', 0
FROM payments
WHERE localprodkey = 0
