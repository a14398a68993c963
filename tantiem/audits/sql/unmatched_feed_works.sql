-- uses: feed_work_map
WITH ids AS (
    SELECT workkey AS feed_workkey, lpad(workkey::VARCHAR, 9, '0') AS padded,
        count(*) AS line_count, coalesce(sum(amount), 0) AS amount
    FROM feed_payments
    GROUP BY workkey
), judged AS (
    SELECT feed_workkey,
        CASE WHEN feed_workkey IS NULL THEN 'no_id'
            WHEN length(feed_workkey::VARCHAR) > 9 THEN 'too_long'
            WHEN NOT EXISTS (
                FROM catalogue_records
                WHERE kind = 'reference'
                    AND rtrim(reftype, ' ') = 'NDREF' AND rtrim(reference, ' ') = padded
            ) THEN 'no_reference'
            WHEN NOT EXISTS (FROM feed_work_map WHERE reference = padded) THEN 'superseded'
            ELSE (
                SELECT ['no_work', NULL, 'ambiguous'][least(count(DISTINCT workkey), 2) + 1]
                FROM feed_work_map WHERE reference = padded
            )
        END AS reason,
        line_count, amount
    FROM ids
)
SELECT * FROM judged WHERE reason IS NOT NULL
