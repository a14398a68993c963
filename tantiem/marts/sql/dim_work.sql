-- uses: work_states, stg_work_grade
WITH latest AS (
    SELECT *,
        list_transform([1, 4, 7], lambda start:
            regexp_extract('0' || trim(workduration[start:start + 1], ' '), '^[0-9]+$')) AS pieces,
        (SELECT max(worktitleoriginal) FROM work_history AS original
         WHERE original.kind = 'original_title'
            AND original.iceworkkey = work_states.iceworkkeyorig
            AND original.distributionkey = work_states.distributionkey) AS original_title
    FROM work_states
    QUALIFY distributionkey = max(distributionkey) OVER (PARTITION BY iceworkkey)
)
SELECT iceworkkey AS IceWorkKey,
    worktitle AS WorkTitle,
    worktitle || ' (' || iceworkkey || ')' AS WorkTitleKeyLatest,
    TRY_CAST(pieces[1] AS INTEGER) * 3600 + TRY_CAST(pieces[2] AS INTEGER) * 60
        + TRY_CAST(pieces[3] AS INTEGER) AS WorkDurationSec,
    iceworkkeyorig AS OriginalWorkIceWorkKey,
    original_title AS OriginalWorkTitle,
    original_title || ' (' || iceworkkeyorig || ')' AS OriginalWorkTitleAndKeyLatest,
    coalesce(GraderingSenasteSomAvrakning, 'a') AS GraderingSenasteSomAvrakning,
    coalesce(GraderingAntalUnikaSomRegistrerat, 1) AS GraderingAntalUnikaSomRegistrerat,
    coalesce(GraderingarListaUnikaSomRegistrerat, '') AS GraderingarListaUnikaSomRegistrerat
FROM latest LEFT JOIN stg_work_grade USING (iceworkkey)
