-- uses: fact_feed_payments
SELECT * FROM fact_feed_payments
