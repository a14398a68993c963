SELECT coalesce(rtrim(lnland, ' '), '') AS CountryCode,
    coalesce(lnnamn, 'Okänt land') AS CountryNameSwe,
    coalesce(lnname, 'Okänt land') AS CountryNameEng
FROM (SELECT DISTINCT rtrim(countryofuse, ' ') AS seen FROM report_rows)
LEFT JOIN code_lists ON kind = 'country' AND rtrim(lnland, ' ') = seen
