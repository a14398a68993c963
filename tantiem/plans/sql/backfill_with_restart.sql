-- uses: backfill_facts
SELECT * REPLACE (if(row_number() OVER (ORDER BY load_year, fact) <= 3, 1, 2) AS attempt)
FROM backfill_facts
