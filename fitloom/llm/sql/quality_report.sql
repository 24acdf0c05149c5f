-- The measures of every document, and the verdict of all standard rules taken in any order.
WITH split_texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
placed_words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split_texts
),
phrases AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER reading || ' ' || lead(word, 2) OVER reading AS phrase
    FROM placed_words
    WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
),
repeated AS (
    SELECT doc_id, place FROM phrases QUALIFY count(phrase) OVER (PARTITION BY doc_id, phrase) > 1
),
repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS covered_words
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered FROM repeated)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered_words, 0) AS n_repeat_words,
    n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
    NOT (
        base_failed
        OR word_chars NOT BETWEEN 2 * n_words AND 15 * n_words
        OR 4 * n_symbols > n_words
        OR 2 * n_dup_lines > len(string_split(body, chr(10)))
        OR len(regexp_extract_all(body, '\p{Lu}')) > 0.5 * word_chars
        OR len(regexp_extract_all(body, '[^\p{L}\p{M}\x20\x09-\x0D]')) > 0.4 * word_chars
        OR len(regexp_extract_all(body, '\x{FFFD}')) > 0.01 * length(body)
        OR body ILIKE '%lorem ipsum%'
    ) AS kept
FROM split_texts LEFT JOIN repeats USING (doc_id)
