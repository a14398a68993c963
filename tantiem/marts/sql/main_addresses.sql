-- Every combination of a member number's main domestic address, main foreign address and postcode.
WITH main AS (
    SELECT detail.*
    FROM member_register AS detail JOIN member_register AS address USING (mdmdnr, adadnr)
    WHERE address.kind = 'address' AND rtrim(address.adadtp, ' ') = '01'
)
SELECT mdmdnr AS MdlMedlemsnr,
    if(trim(home.asort, ' ') <> '', 'SE', rtrim(abroad.auland, ' ')) AS MdlLandKod,
    home.asort AS MdlSvenskOrt,
    rtrim(home.asponr, ' ') AS MdlPostNr,
    postcode.pnkomu AS MdlKommun,
    postcode.pnlan AS MdlLan
FROM (FROM main WHERE kind = 'domestic') AS home
FULL JOIN (FROM main WHERE kind = 'foreign') AS abroad USING (mdmdnr)
LEFT JOIN code_lists AS postcode
    ON postcode.kind = 'postcode' AND rtrim(postcode.pnponr, ' ') = rtrim(home.asponr, ' ')
