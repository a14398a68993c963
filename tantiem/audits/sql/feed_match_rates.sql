-- uses: feed_work_map, feed_holder_map
WITH lines AS (
    SELECT *, if(length(workkey::VARCHAR) > 9, NULL, lpad(workkey::VARCHAR, 9, '0')) AS padded
    FROM feed_payments
), counted AS (
    SELECT *,
        (SELECT count(DISTINCT workkey) FROM feed_work_map WHERE reference = padded) AS works,
        (SELECT count(DISTINCT ipbasekey) FROM feed_holder_map WHERE veikey = ipkey) AS holders
    FROM lines
)
SELECT distributionkey,
    ['none', 'one', 'several'][least(works, 2) + 1] AS work_match,
    ['none', 'one', 'several'][least(holders, 2) + 1] AS holder_match,
    count(*) AS line_count,
    count(DISTINCT workkey) AS feed_works,
    coalesce(sum(amount), 0) AS amount
FROM counted
GROUP BY 1, 2, 3
