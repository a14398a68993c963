WITH links AS (
    SELECT veikey, vetkey, vecaen FROM catalogue_records WHERE kind = 'holder_link'
)
SELECT links.*, named.ipbasekey, named.ipnamekey
FROM links
LEFT JOIN catalogue_records AS named
    ON named.kind = 'holder_name' AND named.ipinamenbr > 0 AND named.ipinamenbr = links.vecaen
WHERE NOT EXISTS (
    FROM links AS newer WHERE newer.veikey = links.veikey AND newer.vetkey > links.vetkey
)
