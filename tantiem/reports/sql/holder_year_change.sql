-- uses: yearly_net
WITH calendar AS (
    SELECT IceIPBaseKey,
        unnest(generate_series(min(load_year), (SELECT max(load_year) FROM yearly_net)))::INTEGER
            AS load_year
    FROM yearly_net
    GROUP BY IceIPBaseKey
)
SELECT IceIPBaseKey, load_year,
    coalesce(earned, 0) AS net,
    net - lag(coalesce(earned, 0)) OVER years AS net_change,
    CASE WHEN row_number() OVER years = 1 THEN 'new'
        WHEN lag(earned) OVER years IS NULL THEN if(earned IS NULL, 'inactive', 'returned')
        ELSE if(earned IS NULL, 'lapsed', 'continuing')
    END AS movement
FROM calendar LEFT JOIN yearly_net USING (IceIPBaseKey, load_year)
WINDOW years AS (PARTITION BY IceIPBaseKey ORDER BY load_year)
