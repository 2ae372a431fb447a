-- Two rounds of k-means on each sixteenth of the vectors, by comparing every part with every entry.
WITH kept AS (
    SELECT vec_id, label, embedding, len(embedding) // 16 AS width
    FROM embeddings
    WHERE len(embedding) = len([x FOR x IN embedding IF isfinite(x)])
), components AS (
    SELECT vec_id, place // width AS part, place % width AS axis, floor(256 * x::DOUBLE)::BIGINT AS x
    FROM (SELECT *, unnest(embedding) AS x, unnest(range(len(embedding))) AS place FROM kept)
), first_books AS (
    SELECT part, dense_rank() OVER (ORDER BY vec_id) - 1 AS entry, axis, x AS centre
    FROM components
    QUALIFY entry < 64
), first_choices AS (
    SELECT vec_id, part, entry, sum((x - centre) * (x - centre)) AS distance
    FROM components JOIN first_books USING (part, axis)
    GROUP BY vec_id, part, entry
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1
), second_books AS (
    SELECT part, entry, axis, coalesce(floor(avg(x))::BIGINT, min(centre)) AS centre
    FROM first_books
    LEFT JOIN (FROM first_choices JOIN components USING (vec_id, part)) USING (part, entry, axis)
    GROUP BY part, entry, axis
), second_choices AS (
    SELECT vec_id, part, entry, sum((x - centre) * (x - centre)) AS distance
    FROM components JOIN second_books USING (part, axis)
    GROUP BY vec_id, part, entry
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1
), final_books AS (
    SELECT part, entry, axis, coalesce(floor(avg(x))::BIGINT, min(centre)) AS centre
    FROM second_books
    LEFT JOIN (FROM second_choices JOIN components USING (vec_id, part)) USING (part, entry, axis)
    GROUP BY part, entry, axis
), final_choices AS (
    SELECT vec_id, part, entry, sum((x - centre) * (x - centre)) AS distance
    FROM components JOIN final_books USING (part, axis)
    GROUP BY vec_id, part, entry
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1
)
SELECT
    vec_id,
    string_agg(printf('%02x', entry), '' ORDER BY part) AS code,
    sum(distance)::BIGINT AS error,
    (sum(sum(distance)) OVER (PARTITION BY label))::BIGINT AS label_error,
    (SELECT sha256(string_agg(centre, ',' ORDER BY part, entry, axis)) FROM final_books)
        AS codebooks_sha256
FROM final_choices JOIN kept USING (vec_id)
GROUP BY vec_id, label
