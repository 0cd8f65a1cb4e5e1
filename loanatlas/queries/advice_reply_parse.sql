WITH trimmed AS (
    SELECT DISTINCT reply_id, cluster_key, received_at,
        regexp_replace(reply, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS body
    FROM advice_replies
), judged AS (
    SELECT *, CASE
        WHEN body IS NULL THEN 'failed'
        WHEN NOT json_valid(body) THEN 'text'
        -- Outside strings, DuckDB also forgives trailing commas, NaN and Infinity.
        WHEN regexp_matches(
            regexp_replace(body, '"(\\.|[^"\\])*"', '0', 'g'), ',\s*[\]}]|(?i:nan|inf)'
        ) THEN 'text'
        WHEN body LIKE '{%' THEN 'object'
        ELSE 'not_object'
    END AS outcome
    FROM trimmed
), members AS (
    SELECT reply_id, map_from_entries(list((key, [text]))) AS texts
    FROM (
        SELECT
            reply_id,
            key,
            CASE type WHEN 'VARCHAR' THEN value ->> '$' WHEN 'NULL' THEN NULL ELSE '' END AS text
        FROM judged, json_each(if(outcome = 'object', body, '{}'))
        QUALIFY id = max(id) OVER (PARTITION BY reply_id, key)
    )
    GROUP BY reply_id
)
SELECT
    reply_id, cluster_key, received_at, outcome,
    if(outcome = 'text', body, coalesce(texts['insights'], [''])[1]) AS insights,
    coalesce(texts['acciones_recomendadas'], [''])[1] AS acciones_recomendadas
FROM judged LEFT JOIN members USING (reply_id)
