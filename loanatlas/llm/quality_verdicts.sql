WITH texts AS (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS text FROM documents
), parsed AS MATERIALIZED (
    SELECT *,
        regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(text, chr(10)),
            lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM texts
), windows AS (
    SELECT row_id, place, count(*) OVER (PARTITION BY row_id, three) AS times
    FROM (
        SELECT row_id, unnest(range(1, len(words) - 1)) AS place,
            unnest([words[place:place + 2] FOR place IN range(1, len(words) - 1)]) AS three
        FROM parsed
    )
), repeats AS (
    SELECT row_id, count(DISTINCT place + step) AS n_repeat_words
    FROM windows, range(3) AS steps(step) WHERE times > 1 GROUP BY row_id
), measured AS (
    SELECT doc_id, text, words, lines,
        len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words
    FROM parsed LEFT JOIN repeats USING (row_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed
        AND 100 * n_symbols <= 10 * n_words
        AND 100 * n_dup_lines <= 50 * len(lines)
        AND word_chars BETWEEN 2 * n_words AND 12 * n_words
        AND 100 * len([word FOR word IN words IF NOT regexp_matches(word, '\pL')]) <= 20 * n_words
        AND 100 * len(regexp_extract_all(text, '\p{Lu}')) <= 40 * word_chars
        AND 100 * len(regexp_extract_all(text, '\p{Nd}')) <= 40 * word_chars
        AND 100 * len(regexp_extract_all(text, '(?m)(\.\.\.|…) *$')) <= 50 * len(lines)
        AND NOT regexp_matches(text, '(?i)lorem ipsum') AS kept
FROM measured
