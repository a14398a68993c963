-- uses: decoded_members
SELECT decoded_members.*, mdsokd || ' - ' || sonamn AS MdlStatusOrsak
FROM decoded_members
LEFT JOIN code_lists
    ON kind = 'status_reason' AND rtrim(somdst, ' ') = mdmdst AND rtrim(sosokd, ' ') = mdsokd
