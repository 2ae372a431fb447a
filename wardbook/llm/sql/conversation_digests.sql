-- What must be read back from each rendered conversation, worked out from its turns.
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text
    FROM conversations
), joined AS (
    SELECT
        conv_id,
        count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, role, text) AS said,
        string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn, role, text) AS learnt
    FROM turns
    GROUP BY conv_id
)
SELECT
    conv_id,
    n_turns,
    sha256(said) AS turns_sha256,
    length(learnt) AS loss_chars,
    sha256(learnt) AS loss_sha256,
    -- Markers take eight characters a turn in place of two, and each escape takes one.
    CAST(length(said) + 6 * n_turns + list_sum([
        len(string_split(said, control)) - 1
        FOR control IN ['\', '<|', '|>', '</s>', '<s>', '[INST]', '[/INST]', '<<SYS>>', '<</SYS>>']
    ]) AS BIGINT) AS formatted_chars
FROM joined
