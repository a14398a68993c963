-- uses: fact_reservations, run_dates
WITH held AS (
    SELECT DistAreaCodeKey AS area, AmountReserved AS money,
        date_trunc('month', run_date) AS added_in,
        if(SettledDate IS NULL, NULL, date_trunc('month', greatest(SettledDate, run_date)))
            AS released_in
    FROM fact_reservations JOIN run_dates USING (DistKey)
    WHERE AmountReserved IS NOT NULL AND run_date IS NOT NULL
), calendar AS (
    SELECT area AS DistAreaCodeKey,
        unnest(
            generate_series(min(added_in), max(coalesce(released_in, added_in)), INTERVAL 1 MONTH)
        )::DATE AS month_start
    FROM held
    GROUP BY area
)
SELECT DistAreaCodeKey, month_start,
    coalesce(sum(money) FILTER (added_in < month_start), 0)
        - coalesce(sum(money) FILTER (released_in < month_start), 0) AS opening,
    coalesce(sum(money) FILTER (added_in = month_start), 0) AS added,
    coalesce(sum(money) FILTER (released_in = month_start), 0) AS released,
    opening + added - released AS closing
FROM calendar JOIN held ON area IS NOT DISTINCT FROM DistAreaCodeKey
GROUP BY DistAreaCodeKey, month_start
