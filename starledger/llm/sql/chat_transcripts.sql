WITH turns AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text
    FROM conversations WHERE conv_id IS NOT NULL
), rendered AS (
    SELECT *, '<|im_start|>' || role || chr(10) || text || '<|im_end|>' || chr(10) AS rendering FROM turns
), prefixes AS (
    SELECT
        *,
        list([role, text]) OVER so_far AS history,
        (row_number() OVER so_far - 1) // 10000 AS part,
        row_number() OVER so_far = count(*) OVER (PARTITION BY conv_id) AS is_whole
    FROM rendered
    WINDOW so_far AS (PARTITION BY conv_id ORDER BY turn NULLS LAST, role, sha256(text) ROWS UNBOUNDED PRECEDING)
), maximal AS (
    SELECT min(conv_id) AS conv_id, len(history) AS n_turns, count(*) AS n_copies
    FROM prefixes GROUP BY history HAVING bool_and(is_whole)
), placed AS (
    SELECT *, (sum(length(rendering)) OVER (PARTITION BY conv_id, part ORDER BY len(history)) - 1)::BIGINT AS finish
    FROM prefixes
)
SELECT
    conv_id,
    n_turns,
    n_copies,
    part,
    (n_turns + 9999) // 10000 AS n_parts,
    string_agg(rendering, '' ORDER BY finish) AS text,
    coalesce(list(
        {'start': finish - length(text || '<|im_end|>'), 'end': finish} ORDER BY finish
    ) FILTER (role = 'assistant'), []) AS trained_spans,
    bool_or(contains(text, '<|im_start|>') OR contains(text, '<|im_end|>')) AS has_marker
FROM placed JOIN maximal USING (conv_id)
GROUP BY conv_id, n_turns, n_copies, part
