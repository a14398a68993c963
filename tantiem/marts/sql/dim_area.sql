SELECT rtrim(area.aoaoid, ' ') AS DistAreaCodeKey,
    area.aotext AS DistAreaDesc,
    area.aotext || ' (' || rtrim(area.aoaoid, ' ') || ')' AS DistAreaDescAndKey,
    coalesce(grouped.distareagroupdesc, 'Övriga') AS DistAreaGroupDesc
FROM code_lists AS area
LEFT JOIN code_lists AS grouped
    ON grouped.kind = 'area_group' AND rtrim(grouped.distareacodekey, ' ') = rtrim(area.aoaoid, ' ')
WHERE area.kind = 'area'
