WITH seen AS (
    SELECT DISTINCT
        rtrim(unnest([societycode, usagereportsocietycode, helpsocietycode]), ' ') AS code
    FROM payments
), known AS (
    SELECT rtrim(society.scslsk, ' ') AS code, society.scakny, rtrim(society.scland, ' ') AS land,
        country.lnnamn, country.lnname
    FROM code_lists AS society
    JOIN code_lists AS country ON rtrim(country.lnland, ' ') = rtrim(society.scland, ' ')
    WHERE society.kind = 'society' AND country.kind = 'country'
)
SELECT code AS SocietyCode,
    coalesce(scakny, fallback) AS SocietyName,
    coalesce(land, '--') AS SocietyCountryCode,
    coalesce(lnnamn, fallback) AS SocietyCountryNameSwe,
    coalesce(lnname, fallback) AS SocietyCountryNameEng
FROM (SELECT code, code || ' - Okänt sällskap' AS fallback FROM seen) LEFT JOIN known USING (code)
