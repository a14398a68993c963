-- Every hundredth id against every other row.
WITH usable AS (
    SELECT vec_id, label, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding IF isfinite(x)] AS vector
    FROM embeddings
    WHERE label IS NOT NULL AND len(vector) = len(embedding)
),
scored AS (
    SELECT
        anchor.vec_id AS anchor_id,
        other.vec_id,
        anchor.label = other.label AS same_label,
        list_dot_product(anchor.vector::DOUBLE[], other.vector::DOUBLE[])::BIGINT AS score
    FROM usable AS anchor
    JOIN usable AS other ON other.vec_id != anchor.vec_id
    WHERE anchor.vec_id % 100 = 0
),
positives AS (
    SELECT * FROM scored WHERE same_label
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT
    anchor_id,
    positive.vec_id AS positive_id,
    row_number() OVER (
        PARTITION BY anchor_id, positive.vec_id ORDER BY negative.score DESC, negative.vec_id
    )::INTEGER AS rank,
    negative.vec_id AS negative_id,
    positive.score AS positive_score,
    negative.score AS negative_score
FROM positives AS positive
JOIN scored AS negative USING (anchor_id)
WHERE NOT negative.same_label
    AND 100 * negative.score BETWEEN 80 * positive.score AND 100 * positive.score
QUALIFY rank <= 5
