-- uses: fact_reservations
SELECT * FROM fact_reservations
