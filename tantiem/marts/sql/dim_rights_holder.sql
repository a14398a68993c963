-- uses: named_snapshots, stg_member
WITH latest AS (
    SELECT *, TRY_CAST(regexp_extract('0' || trim(localsocietyaffnbr, ' '), '^[0-9]+$') AS BIGINT)
        AS member_number
    FROM named_snapshots
    WHERE kind = 'holder' AND iceipbasekey IS NOT NULL
    QUALIFY distributionkey = max(distributionkey) OVER (PARTITION BY iceipbasekey)
)
SELECT iceipbasekey AS IPBaseKey,
    full_name AS IPBaseName,
    full_name || ' (' || iceipbasekey || ')' AS IPBaseNameAndKey,
    nullif(dateofdeath::DATE, DATE '1899-12-30') AS IPBDateOfDeath,
    stg_member.*
FROM latest LEFT JOIN stg_member ON MdlMedlemsnr = member_number
