-- uses: fact_payments, fact_feed_payments, fact_reservations
WITH facts AS (
    SELECT IceWorkKey, IceIPBaseKey AS main_holder, AmountDistributed AS main FROM fact_payments
    UNION ALL BY NAME
    SELECT IceWorkKey, IceIPBaseKey AS feed_holder, AmountDistributed AS feed
    FROM fact_feed_payments
    UNION ALL BY NAME
    SELECT IceWorkKey, AmountReserved, SettledDate FROM fact_reservations
)
SELECT IceWorkKey,
    coalesce(sum(main), 0) AS main_paid,
    coalesce(sum(feed), 0) AS feed_paid,
    main_paid + feed_paid AS total_paid,
    coalesce(sum(AmountReserved), 0) AS reserved,
    coalesce(sum(AmountReserved) FILTER (SettledDate IS NULL), 0) AS still_reserved,
    count(DISTINCT coalesce(main_holder, feed_holder)) AS holders,
    count(DISTINCT main_holder) + count(DISTINCT feed_holder) - holders AS holders_in_both
FROM facts
GROUP BY IceWorkKey
