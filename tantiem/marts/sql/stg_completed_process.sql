SELECT load_year, processkey, rtrim(distributionareacode, ' ') AS distributionareacode
FROM process_records
WHERE kind = 'process'
    AND rtrim(distributionphase, ' ') = 'D7'
    AND rtrim(distributionstatus, ' ') = '+'
