-- The template's length is that of <s>, each turn's marks, and a backslash per control string.
WITH turns AS (
    SELECT conv_id, coalesce(role, '') AS speaker, coalesce(text, '') AS said,
           row_number() OVER (PARTITION BY conv_id ORDER BY turn, role, text) AS position
    FROM conversations
), joined AS (
    SELECT conv_id, count(*) AS n_turns,
           string_agg(speaker || chr(10) || said || chr(10), '' ORDER BY position) AS listing,
           string_agg(if(speaker = 'assistant', said, ''), '' ORDER BY position) AS trained,
           3 + sum(length(said)
               + CASE speaker WHEN 'user' THEN 13 WHEN 'system' THEN 11 WHEN 'assistant' THEN 11
                      ELSE 19 + length(speaker) END
               + len(regexp_extract_all(speaker || ' ' || said,
                   '<\\*/?s>|\[\\*(/?SYS|/?INST|REPLY|/?ROLE|TEXT)\]'))) AS formatted_chars
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(listing) AS turns_sha256, length(trained) AS loss_chars,
       sha256(trained) AS loss_sha256, formatted_chars::BIGINT AS formatted_chars
FROM joined
