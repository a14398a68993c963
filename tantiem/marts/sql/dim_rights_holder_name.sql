-- uses: named_snapshots
WITH latest AS (
    FROM named_snapshots
    WHERE kind = 'name' AND iceipnamekey IS NOT NULL
    QUALIFY distributionkey = max(distributionkey) OVER (PARTITION BY iceipnamekey)
)
SELECT latest.iceipnamekey AS IPNameKey,
    latest.full_name AS IPInfoName,
    latest.full_name || ' (' || latest.iceipnamekey || ')' AS IPInfoNameAndKey,
    iceipbasekey AS IPBaseKey,
    holder.full_name || ' (' || iceipbasekey || ')' AS IPBaseNameAndKey
FROM latest JOIN named_snapshots AS holder USING (iceipbasekey, distributionkey)
WHERE holder.kind = 'holder'
