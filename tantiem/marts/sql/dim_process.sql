-- uses: named_processes
SELECT * EXCLUDE (kind) FROM named_processes WHERE kind = 'process'
