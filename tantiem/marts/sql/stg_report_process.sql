SELECT process.load_year, process.processkey,
    coalesce(analogy.selectedprocesskey, process.processkey) AS ReportProcessKey
FROM process_records AS process
LEFT JOIN process_records AS analogy
    ON analogy.kind = 'analogy'
    AND analogy.load_year = process.load_year
    AND analogy.selectionkey = process.processkey
WHERE process.kind = 'process'
