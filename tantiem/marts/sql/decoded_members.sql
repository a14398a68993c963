-- One row per author or publisher, with every profile column that needs no lookup table.
WITH members AS (
    SELECT mdmdnr, mdnamn, mdfnmn, mdopnr, crtdte, mdafdt, mdatdt, mdaudt, mdstdt, mdsodt,
        rtrim(COLUMNS('^md(mdty|medb|mdst|sokd|stav|knkd|spkd|sbyt|stop)$'), ' '),
        ltrim(trim(COLUMNS('^md(mdst|stav|knkd|sbyt|stop)$'), ' '), '0') AS 'digits_\1',
        rtrim(mdmdty, ' ') IN ('01', '03') AS is_person,
        mdopnr::VARCHAR AS id_text
    FROM member_register
    WHERE kind = 'member' AND rtrim(mdmdty, ' ') IN ('01', '02', '03', '04', '07')
)
-- The register's codes, without leading zeros, and their labels.
SELECT mdmdst, mdsokd,
    mdmdnr AS MdlMedlemsnr,
    MAP {'01': '1 - Upphovsperson', '02': '2 - Förlag', '03': '3 - Fysisk person',
         '04': '4 - Juridisk person', '07': '7 - Direktlicensgivare'}[mdmdty] AS MdlMedlemstyp,
    if(mdfnmn IS NULL OR NOT is_person AND lower(rtrim(mdfnmn, ' ')) = lower(rtrim(mdnamn, ' ')),
       mdnamn, mdnamn || ', ' || mdfnmn) AS MdlNamn,
    if(is_person AND mdopnr >= 10000000, try_strptime(id_text[1:8], '%Y%m%d')::DATE, NULL)
        AS MdlFodelseDatum,
    if(is_person, mdmedb, NULL) AS MdlFolkbokforingLand,
    if(is_person, NULL,
       regexp_replace(
           id_text, if(mdopnr > 9999999999, '(.{8})', '(.{0,6})') || '(.{0,4}).*', '\1-\2')
    ) AS MdlOrganisationsnr,
    crtdte AS MdlUpplaggningsdatum,
    mdafdt AS MdlAnslutenFranDatum,
    mdatdt AS MdlAnslutTillDatum,
    mdspkd AS MdlSprakKod,
    mdaudt AS MdlAvlidenUpphortDatum,
    mdstdt AS MdlStatusDatum,
    mdsodt AS MdlStatusOrsaksdatum,
    if(mdaudt = 0, 'Ej avliden/upphört', 'Avliden/upphört') AS MdlAvlidenUpphort,
    coalesce(MAP {'': '0 - Registrerad', '1': '1 - Ansluten', '9': '9 - Inaktiv'}[digits_mdst],
             'Okänd status (' || mdmdst || ')') AS MdlStatus,
    coalesce(MAP {'': '0 - Ej påbörjat avslut', '1': '1 - Påbörjat avslut',
                  '2': '2 - Ärende skapat', '3': '3 - Slutfört'}[digits_stav],
             'Okänt värde (' || mdstav || ')') AS MdlStatusAvslut,
    coalesce(MAP {'': '0 - Okänd', '1': '1 - Kvinna', '2': '2 - Man'}[digits_knkd],
             'Okänt värde (' || mdknkd || ')') AS MdlKon,
    coalesce(MAP {'': '0 - Nej', '1': '1 - Ja'}[digits_sbyt],
             'Okänt värde (' || mdsbyt || ')') AS MdlSallskapsbyte,
    coalesce(MAP {'': '0 - Nej', '1': '1 - Ja'}[digits_stop],
             'Okänt värde (' || mdstop || ')') AS MdlStoppadUtbetalning
FROM members
