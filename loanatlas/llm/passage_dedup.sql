WITH parsed AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT row_id, coalesce(doc_id, 9223372036854775807) AS doc, len(words) AS n_words,
        generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM parsed
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS passage
    FROM words
), judged AS (
    SELECT *, place + 12 <= n_words AND min(doc) OVER (PARTITION BY passage) < doc AS seen
    FROM windows
), marked AS (
    SELECT *, bool_or(seen) OVER (
        PARTITION BY row_id ORDER BY place ROWS BETWEEN 12 PRECEDING AND CURRENT ROW) AS removed
    FROM judged
), summed AS (
    SELECT row_id, count(*) FILTER (removed) AS n_removed,
        string_agg(word, ' ' ORDER BY place) FILTER (NOT removed) AS kept
    FROM marked GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_removed, 0) AS n_removed,
    sha256(coalesce(kept, '')) AS kept_sha256
FROM parsed LEFT JOIN summed USING (row_id)
