-- uses: fact_payments, dim_rights_holder, run_dates
WITH flags AS (
    SELECT IPBaseKey AS IceIPBaseKey, min(IPBDateOfDeath) AS date_of_death,
        count(*) FILTER (MdlStoppadUtbetalning = '1 - Ja') > 0 AS payouts_stopped
    FROM dim_rights_holder
    GROUP BY IPBaseKey
)
SELECT IceIPBaseKey, DistKey, run_date, date_of_death,
    coalesce(run_date > date_of_death, false) AS after_death, payouts_stopped,
    count(*) AS line_count, coalesce(sum(AmountDistributed), 0) AS net
FROM fact_payments JOIN flags USING (IceIPBaseKey) LEFT JOIN run_dates USING (DistKey)
WHERE DistKey IS NOT NULL AND (after_death OR payouts_stopped)
GROUP BY ALL
