WITH history AS (
    SELECT rtrim(reference, ' ') AS reference, refseqnbr, workkey, rtrim(reftype, ' ') AS reftype
    FROM catalogue_records
    WHERE kind = 'reference'
)
SELECT reference, refseqnbr, workkey
FROM history
WHERE reftype = 'NDREF' AND NOT EXISTS (
    FROM history AS newer
    WHERE newer.reference = history.reference AND newer.refseqnbr > history.refseqnbr
)
