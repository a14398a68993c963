-- uses: stg_member
SELECT MdlMedlemsnr, count(*) AS copies, count(DISTINCT profile) AS variants
FROM stg_member AS profile
GROUP BY MdlMedlemsnr
HAVING copies > 1
