WITH plain (list_name, code, description) AS (
    SELECT 'dim_role_code', unnest(['A', 'AD', 'AR', 'C', 'CA', 'E', 'SA', 'SE', 'SR', 'TR']), NULL
    UNION ALL
    SELECT 'dim_right_type', unnest(['PR', 'MR']), NULL
    UNION ALL
    SELECT DISTINCT 'dim_commission_type', deductiontype::VARCHAR, description
    FROM code_lists WHERE kind = 'deduction_type' AND rtrim(deductiontypecode, ' ') = 'C'
    UNION ALL
    SELECT 'dim_reservation_approval', ascid::VARCHAR, description
    FROM code_lists WHERE kind = 'approval' AND ascid IN (1, 2, 5, 6, 7, 8, 9)
    UNION ALL
    SELECT 'dim_reservation_status', resstatus::VARCHAR, resstatusdescriptionswe
    FROM code_lists WHERE kind = 'reservation_status'
)
SELECT *, description || ' (' || code || ')' AS labelled FROM plain
UNION ALL
SELECT 'dim_commission_type', '0', 'Inget kommissionsavdrag', 'Inget kommissionsavdrag'
UNION ALL
SELECT 'dim_distribution_code', rtrim(distributioncode, ' '), max(pdcdescriptionswe),
    max(pdcdescriptionswe || ' (' || rtrim(distributioncode, ' ') || ')')
FROM code_lists WHERE kind = 'distribution_code'
GROUP BY 2
