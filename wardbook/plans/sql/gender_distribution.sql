SELECT
    sum((folded = 'male')::INT)::BIGINT AS male_count,
    sum((folded = 'female')::INT)::BIGINT AS female_count,
    sum((folded = 'other')::INT)::BIGINT AS other_count
FROM (SELECT coalesce(lower(rtrim(gender, ' ')), '') AS folded FROM patients)
