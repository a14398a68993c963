-- Grows every family downwards from its root; works that are never reached hang on a loop.
-- uses: dim_work
WITH RECURSIVE works AS (
    SELECT DISTINCT IceWorkKey, nullif(OriginalWorkIceWorkKey, IceWorkKey) AS parent FROM dim_work
), rooted AS (
    SELECT IceWorkKey, coalesce(parent, IceWorkKey) AS root_key, if(parent IS NULL, 0, 1) AS depth
    FROM works
    WHERE parent IS NULL OR parent NOT IN (SELECT IceWorkKey FROM works)
    UNION ALL
    SELECT works.IceWorkKey, root_key, depth + 1
    FROM rooted JOIN works ON parent = rooted.IceWorkKey
), families AS (
    SELECT root_key, count(DISTINCT IceWorkKey) AS family_works,
        coalesce(sum(amount), 0) AS family_amount
    FROM rooted LEFT JOIN payments USING (IceWorkKey)
    GROUP BY root_key
)
SELECT IceWorkKey, root_key, depth, root_key IS NULL AS in_loop, family_works, family_amount
FROM works LEFT JOIN rooted USING (IceWorkKey) LEFT JOIN families USING (root_key)
