-- uses: yearly_net
WITH ranked AS (
    SELECT load_year, earned,
        count(*) OVER (PARTITION BY load_year) AS n,
        sum(earned) OVER (PARTITION BY load_year) AS everything,
        row_number() OVER from_the_top AS place,
        sum(earned) OVER from_the_top - earned AS above
    FROM yearly_net
    WHERE earned > 0
    WINDOW from_the_top AS (PARTITION BY load_year ORDER BY earned DESC, IceIPBaseKey)
)
SELECT load_year, n AS holders, everything AS net,
    2 * sum((n + 1 - place) * earned)::DOUBLE / (n * everything::DOUBLE) - (n + 1) / n AS gini,
    (sum(earned) FILTER (place <= (n + 99) // 100))::DOUBLE / everything::DOUBLE
        AS top_percent_share,
    count(*) FILTER (2 * above < everything) AS holders_for_half
FROM ranked
GROUP BY load_year, n, everything
