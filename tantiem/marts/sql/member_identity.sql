-- uses: decoded_members
SELECT MdlMedlemsnr, MdlMedlemstyp, MdlNamn, MdlFodelseDatum, MdlFolkbokforingLand,
    MdlOrganisationsnr, MdlUpplaggningsdatum, MdlAnslutenFranDatum, MdlAnslutTillDatum, MdlSprakKod
FROM decoded_members
