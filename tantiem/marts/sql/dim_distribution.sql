WITH runs (DistKey, DistDesc, DistDate) AS (
    SELECT distributionkey, description, distributiondate::DATE
    FROM code_lists
    WHERE kind = 'distribution' AND distributiondate IS NOT NULL
    UNION ALL
    SELECT anatnr + 1000000, 'NCB - ' || anatxt, chgdte::DATE
    FROM code_lists
    WHERE kind = 'agency_distribution'
        AND rtrim(anjbss, ' ') = '+' AND rtrim(anjbst, ' ') IN ('08', '11')
), links AS (
    SELECT link.kind, link.distributionkey, link.distatnr,
        {id: payout.disteventkey, text: payout.disteventdesc, day: payout.disteventorderdate}
            AS payout
    FROM code_lists AS link
    LEFT JOIN (FROM code_lists WHERE kind = 'event') AS payout
        ON payout.disteventkey = link.disteventkey
), linked AS (
    SELECT runs.*, ' (' || DistKey || ')' AS suffix,
        if(DistKey >= 1000000, agency.payout, own.payout) AS chosen
    FROM runs
    LEFT JOIN links AS own ON own.kind = 'event_link' AND own.distributionkey = DistKey
    LEFT JOIN links AS agency ON agency.kind = 'agency_link' AND agency.distatnr = DistKey % 100000
)
SELECT DistKey, DistDesc, DistDesc || suffix AS DistDescAndKey,
    DistDesc || ' -- ' || coalesce(DistDate::VARCHAR, '<Saknar datum>') || suffix
        AS DistDescWithDateAndKey,
    DistDate,
    coalesce(chosen.id, -1) AS DistEventKey,
    coalesce(chosen.text, 'Ej kopplade avräkningar') AS DistEventDesc,
    coalesce(chosen.day, DATE '2200-01-01') AS DistEventOrderDate,
    if(DistDate IS NOT NULL AND DistEventDesc ILIKE 'avräkning%',
       greatest(DistDate, date_trunc('quarter', DistEventOrderDate)::DATE
           + (day(DistEventOrderDate) - 1)::INTEGER),
       DistDate) AS DistDateEventAligned
FROM linked
