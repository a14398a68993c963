SELECT 'catalogue_' || kind AS table_name, workkey, label
FROM catalogue_records WHERE kind IN ('header', 'artist', 'title')
UNION ALL BY NAME
SELECT 'catalogue_holder_name' AS table_name, ipnamekey, ipbasekey, ipinamenbr, label
FROM catalogue_records WHERE kind = 'holder_name'
UNION ALL BY NAME
SELECT 'catalogue_work_share' AS table_name, workkey, ipnamekey, ipbasekey, caecode, shareprc
FROM catalogue_records WHERE kind = 'work_share'
UNION ALL BY NAME
SELECT 'catalogue_reference' AS table_name, workkey, reference, reftype, refseqnbr
FROM catalogue_records WHERE kind = 'reference'
