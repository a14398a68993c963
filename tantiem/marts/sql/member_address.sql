-- uses: decoded_members, main_addresses
SELECT *
FROM (SELECT MdlMedlemsnr FROM decoded_members) LEFT JOIN main_addresses USING (MdlMedlemsnr)
