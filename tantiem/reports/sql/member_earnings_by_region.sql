-- uses: yearly_net, dim_rights_holder
WITH profiles AS (
    SELECT DISTINCT ON (IPBaseKey) IPBaseKey, MdlMedlemstyp, MdlKon, MdlLan
    FROM dim_rights_holder
    ORDER BY IPBaseKey, MdlMedlemstyp NULLS LAST, MdlKon NULLS LAST, MdlLan NULLS LAST
)
SELECT load_year, MdlMedlemstyp, MdlKon, MdlLan, count(*) AS holders, sum(earned) AS net,
    list(earned ORDER BY earned)[(count(*) + 1) // 2] AS median_net
FROM yearly_net LEFT JOIN profiles ON IPBaseKey = IceIPBaseKey
GROUP BY 1, 2, 3, 4
