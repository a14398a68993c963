WITH RECURSIVE links AS (
    SELECT DISTINCT selectionkey AS source, selectedprocesskey AS target
    FROM process_records
    WHERE kind = 'analogy' AND selectionkey IS NOT NULL AND selectedprocesskey IS NOT NULL
), walks AS (
    SELECT source, target, [target] AS visited FROM links
    UNION ALL
    SELECT walks.source, links.target, list_append(visited, links.target)
    FROM walks JOIN links ON links.source = walks.target
    WHERE NOT list_contains(visited, links.target)
)
SELECT source AS processkey, target AS reached_process, min(len(visited))::INTEGER AS hops,
    target NOT IN (SELECT source FROM links) AS is_end,
    (SELECT count(*) FROM report_rows WHERE report_rows.processkey = target) AS report_row_count
FROM walks
GROUP BY source, target
