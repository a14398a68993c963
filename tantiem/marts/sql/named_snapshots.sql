-- Holder and name snapshots, each with its full name.
WITH parts AS (
    SELECT *,
        ltrim(if(kind = 'name', ipifirstname, ipbfirstname), ' ') AS given,
        ltrim(if(kind = 'name', ipiname, ipbname), ' ') AS family
    FROM holder_history
)
SELECT *, if(given <> '', given || ' ' || family, family) AS full_name FROM parts
