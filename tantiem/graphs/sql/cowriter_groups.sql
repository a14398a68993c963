WITH RECURSIVE credits AS (
    SELECT workkey, ipbasekey
    FROM catalogue_records
    WHERE kind = 'work_share' AND ipbasekey IS NOT NULL
        AND coalesce(rtrim(caecode, ' '), '') NOT IN ('E', 'SE')
), links AS (
    SELECT DISTINCT credits.ipbasekey, fellow.ipbasekey AS fellow
    FROM credits JOIN credits AS fellow USING (workkey)
), reached AS (
    SELECT ipbasekey, ipbasekey AS origin FROM links GROUP BY 1 HAVING min(fellow) = ipbasekey
    UNION
    SELECT fellow, origin FROM reached JOIN links USING (ipbasekey) WHERE fellow > origin
), writers AS (
    SELECT ipbasekey, min(origin) AS group_key FROM reached GROUP BY ipbasekey
), repertoires AS (
    SELECT group_key,
        count(DISTINCT ipbasekey) AS group_holders, count(DISTINCT workkey) AS group_works
    FROM writers JOIN credits USING (ipbasekey)
    GROUP BY group_key
)
SELECT ipbasekey, group_key, group_holders, group_works, count(*) - 1 AS cowriters
FROM writers JOIN repertoires USING (group_key) JOIN links USING (ipbasekey)
GROUP BY ALL
