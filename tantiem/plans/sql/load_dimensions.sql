-- uses: dimension_keys
SELECT table_name,
    count(keys.table_name) AS row_count,
    count(DISTINCT [key_value]) FILTER (keys.table_name IS NOT NULL) AS key_count,
    count(keys.table_name) FILTER (key_value IS NULL) AS null_keys
FROM unnest([
    'dim_area', 'dim_code_group', 'dim_commission_type', 'dim_country', 'dim_distribution',
    'dim_distribution_code', 'dim_mandate', 'dim_process', 'dim_production',
    'dim_reservation_approval', 'dim_reservation_status', 'dim_right_type', 'dim_rights_holder',
    'dim_rights_holder_name', 'dim_role_code', 'dim_society', 'dim_work'
]) AS dimensions (table_name)
LEFT JOIN dimension_keys AS keys USING (table_name)
GROUP BY table_name
