-- Compares every holder with every member. DuckDB counts edits in bytes, so each character of a
-- pair of names is first replaced by a single-byte stand-in.
-- uses: dim_rights_holder
WITH people (side, key, written) AS (
    SELECT 'holder', IPBaseKey, IPBaseName FROM dim_rights_holder WHERE MdlMedlemsnr IS NULL
    UNION
    SELECT 'member', mdmdnr, coalesce(mdfnmn, '') || ' ' || mdnamn
    FROM member_register WHERE kind = 'member' AND mdmdnr IS NOT NULL
), names AS (
    SELECT side, key, regexp_replace(trim(lower(written), ' '), ' +', ' ', 'g') AS name
    FROM people
    WHERE name <> ''
), pairs AS (
    SELECT holder.key AS IPBaseKey, member.key AS mdmdnr, holder.name AS one, member.name AS other,
        array_to_string(list_distinct(string_split(one || other, '')), '') AS alphabet,
        array_to_string(list_transform(range(1, 128), lambda code: chr(code::INTEGER)), '') AS bytes
    FROM names AS holder JOIN names AS member ON abs(length(holder.name) - length(member.name)) <= 2
    WHERE holder.side = 'holder' AND member.side = 'member'
), near AS (
    SELECT IPBaseKey, mdmdnr,
        min(
            levenshtein(translate(one, alphabet, bytes), translate(other, alphabet, bytes))
        )::INTEGER AS edits
    FROM pairs
    GROUP BY IPBaseKey, mdmdnr
    HAVING edits <= 2
)
SELECT *, row_number() OVER (PARTITION BY IPBaseKey ORDER BY edits, mdmdnr) = 1 AS is_best FROM near
