WITH trimmed AS (
    SELECT * EXCLUDE (load_year, distributioncode, selectiontype, societycode,
            usagereportsocietycode, helpsocietycode, caecode, typeofright, currency),
        rtrim(COLUMNS([
            'distributioncode', 'selectiontype', 'societycode', 'usagereportsocietycode',
            'helpsocietycode', 'caecode', 'typeofright', 'currency'
        ]), ' ')
    FROM payments
), copied AS (
    SELECT *, count(*) AS copies FROM trimmed GROUP BY ALL HAVING copies > 1
)
SELECT processkey, count(*) AS copy_sets, sum(copies - 1)::BIGINT AS surplus_lines,
    coalesce(sum(amount * (copies - 1)), 0) AS surplus_amount, max(copies) AS most_copies
FROM copied
GROUP BY processkey
