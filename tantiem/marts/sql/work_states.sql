-- What is known of each work in each run.
SELECT iceworkkey, distributionkey, max(COLUMNS(['worktitle', 'workduration', 'iceworkkeyorig']))
FROM work_history
WHERE kind = 'work' AND iceworkkey IS NOT NULL AND distributionkey IS NOT NULL
GROUP BY iceworkkey, distributionkey
