-- uses: work_states
WITH states AS (
    SELECT *, {title: worktitle, duration: workduration, original: iceworkkeyorig} AS state
    FROM work_states
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY iceworkkey ORDER BY distributionkey)
        - row_number() OVER (PARTITION BY iceworkkey, state ORDER BY distributionkey) AS island
    FROM states
)
SELECT iceworkkey, min(distributionkey) AS from_run,
    lead(min(distributionkey)) OVER (PARTITION BY iceworkkey ORDER BY min(distributionkey))
        AS until_run,
    worktitle, workduration, iceworkkeyorig, count(*) AS snapshots
FROM islands
GROUP BY iceworkkey, worktitle, workduration, iceworkkeyorig, island
