-- Each message costs 24 characters of markup plus its role, and each further turn in it 10.
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), marked AS (
    SELECT *, if(role = lag(role) OVER in_order, 10, 24 + length(role)) AS markup
    FROM turns
    WINDOW in_order AS (PARTITION BY conv_id ORDER BY turn, role, text)
), whole AS (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, role, text) AS said,
        string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn, role, text) AS trained,
        sum(markup + length(regexp_replace(text, '<(\\*\|)', '<\\\1', 'g')))::BIGINT AS chars
    FROM marked
    GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(said) AS turns_sha256, length(trained) AS loss_chars,
    sha256(trained) AS loss_sha256, chars AS formatted_chars
FROM whole
