-- The key of every row of every dimension, as text.
-- uses: dim_distribution, dim_area, dim_code_group, dim_process, dim_society, dim_country, dim_work
-- uses: dim_production, dim_rights_holder, dim_rights_holder_name, dim_mandate, dim_code_lists
SELECT list_name AS table_name, code AS key_value FROM dim_code_lists
UNION ALL SELECT 'dim_distribution', DistKey FROM dim_distribution
UNION ALL SELECT 'dim_area', DistAreaCodeKey FROM dim_area
UNION ALL SELECT 'dim_code_group', DistCodeGroupKey FROM dim_code_group
UNION ALL SELECT 'dim_process', ProcessKey FROM dim_process
UNION ALL SELECT 'dim_society', SocietyCode FROM dim_society
UNION ALL SELECT 'dim_country', CountryCode FROM dim_country
UNION ALL SELECT 'dim_work', IceWorkKey FROM dim_work
UNION ALL SELECT 'dim_production', ProductionKey FROM dim_production
UNION ALL SELECT 'dim_rights_holder', IPBaseKey FROM dim_rights_holder
UNION ALL SELECT 'dim_rights_holder_name', IPNameKey FROM dim_rights_holder_name
UNION ALL SELECT 'dim_mandate', MandateId FROM dim_mandate
