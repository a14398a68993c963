WITH latest AS (
    SELECT *, min(load_year) OVER work AS first_year
    FROM work_history
    WHERE kind = 'work' AND iceworkkey IS NOT NULL AND distributionkey IS NOT NULL
    WINDOW work AS (PARTITION BY iceworkkey)
    QUALIFY distributionkey = max(distributionkey) OVER work
)
SELECT iceworkkey, distributionkey, max(COLUMNS(['worktitle', 'workduration', 'iceworkkeyorig'])),
    min(first_year) AS inserted_year, min(load_year) AS version_year
FROM latest
GROUP BY iceworkkey, distributionkey
