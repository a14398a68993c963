-- uses: stg_commission, stg_report_process, feed_holder_map
-- All lines are loaded both ways. A fact row is known by what it is made from.
WITH ways AS (
    SELECT unnest([false, true]) AS blind
), records AS (
    SELECT * REPLACE (
        rtrim(if(blind, lower(distributionphase), distributionphase), ' ') AS distributionphase,
        rtrim(if(blind, lower(typeofright), typeofright), ' ') AS typeofright
    )
    FROM process_records, ways
), terms AS (
    SELECT blind, load_year, processkey, ReportProcessKey, rtrim(distributionareacode, ' ') AS area
    FROM records
    JOIN stg_commission USING (load_year, processkey)
    JOIN stg_report_process USING (load_year, processkey)
    WHERE kind = 'process'
        AND distributionphase = if(blind, 'd7', 'D7')
        AND rtrim(distributionstatus, ' ') = '+'
), booked AS (
    SELECT blind, load_year, processkey, typeofright AS right_type,
        (sum(deductamount) * 10000)::HUGEINT AS whole,
        [
            sum(deductamount) FILTER (deducttype = 3),
            sum(deductamount) FILTER (deducttype = 4),
            sum(deductamount) FILTER (deducttype NOT IN (3, 4))
        ] AS amounts
    FROM records
    WHERE kind = 'deduction'
    GROUP BY 1, 2, 3, 4
), divided AS (
    SELECT *, list_transform(amounts, lambda part:
        (sign(part) * sign(whole)
            * ((2 * abs(part * 10000)::HUGEINT * 1000000000000 + abs(whole)) // (2 * abs(whole)))
        )::DECIMAL(38, 0) * 0.000000000001
    ) AS shares
    FROM booked
    WHERE whole <> 0
), reported AS (
    SELECT * EXCLUDE (load_year) RENAME (processkey AS ReportProcessKey) FROM report_rows
), paid AS (
    SELECT *, [payments::VARCHAR, area, reported::VARCHAR, duration::VARCHAR] AS made_from,
        rtrim(if(blind, lower(typeofright), typeofright), ' ') AS right_type
    FROM payments
    JOIN terms USING (load_year, processkey)
    JOIN reported USING (ReportProcessKey, reportkey, reportrowkey)
    JOIN (SELECT * EXCLUDE (load_year) RENAME (processkey AS ReportProcessKey) FROM report_works)
        USING (ReportProcessKey, reportkey, reportrowkey, workkey)
), history AS (
    SELECT blind, refseqnbr, workkey AS work,
        rtrim(if(blind, lower(reference), reference), ' ') AS reference,
        rtrim(if(blind, lower(reftype), reftype), ' ') AS reftype
    FROM catalogue_records, ways
    WHERE kind = 'reference'
), work_map AS (
    FROM history
    WHERE reftype = if(blind, 'ndref', 'NDREF') AND NOT EXISTS (
        FROM history AS newer
        WHERE newer.blind = history.blind
            AND newer.reference = history.reference
            AND newer.refseqnbr > history.refseqnbr
    )
), fed AS (
    SELECT *, feed_payments::VARCHAR AS line,
        if(length(workkey::VARCHAR) > 9, NULL, lpad(workkey::VARCHAR, 9, '0')) AS reference
    FROM feed_payments, ways
), loaded AS (
    SELECT 'payments' AS fact, blind, load_year, processkey, made_from, amount AS net,
        [coalesce(round(deductamount * shares[n], 4), 0) FOR n IN [1, 2, 3]] AS parts
    FROM paid LEFT JOIN divided USING (blind, load_year, processkey, right_type)
    UNION ALL
    SELECT 'reservations', blind, load_year, processkey,
        [reservations::VARCHAR, area, reported::VARCHAR], reservedamount, NULL
    FROM reservations
    JOIN terms USING (load_year, processkey)
    JOIN reported USING (ReportProcessKey, reportkey, reportrowkey)
    WHERE approvedfordistribution IN (0, 1, 2, 5, 6, 7, 8, 9)
    UNION ALL
    SELECT 'feed', blind, NULL, processkey,
        [line, work::VARCHAR, ipbasekey::VARCHAR, ipnamekey::VARCHAR], amount, NULL
    FROM fed
    LEFT JOIN work_map USING (blind, reference)
    LEFT JOIN feed_holder_map ON veikey = ipkey
), changes AS (
    SELECT * EXCLUDE (blind), sum(if(blind, 1, -1))::INTEGER AS surplus
    FROM loaded
    GROUP BY ALL
    HAVING surplus <> 0
)
SELECT fact, load_year, processkey AS ProcessKey,
    sum(greatest(-surplus, 0))::BIGINT AS rows_lost,
    sum(greatest(surplus, 0))::BIGINT AS rows_gained,
    coalesce(sum(surplus * net), 0)::DECIMAL(38, 4) AS net_change,
    coalesce(sum(surplus * parts[1]), 0)::DECIMAL(38, 4) AS stipend_change,
    coalesce(sum(surplus * parts[2]), 0)::DECIMAL(38, 4) AS member_change,
    coalesce(sum(surplus * parts[3]), 0)::DECIMAL(38, 4) AS other_change
FROM changes
GROUP BY ALL
