-- Takes every document through every order of the five filters, step by step.
WITH RECURSIVE orders(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter
    FROM orders JOIN unnest(['A', 'B', 'C', 'D', 'E']) AS letters(letter)
        ON NOT contains(filter_order, letter)
), texts AS (
    SELECT
        doc_id,
        coalesce(source, '') AS part,
        coalesce(text, '') AS said,
        regexp_extract_all(said, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT
        part,
        doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
        doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS is_toxic,
        concat(
            if(len(words) < 50, 'A', ''),
            if(100 * list_unique(words) < 65 * len(words), 'B', ''),
            if(100 * len(regexp_extract_all(said, '[A-Z]')) > 5 * length(said), 'C', ''),
            if(regexp_matches(said, '[#$%&*|]'), 'D', ''),
            if(doc_id > min(doc_id) OVER (PARTITION BY said), 'E', '')
        ) AS failed
    FROM texts
), steps AS (
    SELECT filter_order, unnest([1, 2, 3, 4, 5]) AS step FROM orders WHERE length(filter_order) = 5
), walked AS (
    SELECT
        *,
        filter_order[step] AS letter,
        contains(failed, letter) AS fails,
        translate(failed, left(filter_order, step - 1), '') = failed AS present
    FROM (SELECT *, unnest((SELECT list(steps) FROM steps), recursive := true) FROM judged)
)
SELECT
    part,
    filter_order,
    step,
    count(*) FILTER (present AND NOT fails) AS kept,
    count(*) FILTER (present AND fails) AS removed,
    count(*) FILTER (fails AND NOT present) AS redundant,
    count(*) FILTER (failed = letter) AS unique_fails,
    count(*) FILTER (present AND fails AND good) AS good_lost,
    count(*) FILTER (present AND fails AND is_toxic) AS toxic_lost,
    (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM walked
GROUP BY part, filter_order, step, letter
