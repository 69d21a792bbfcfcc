WITH numbered AS (
    SELECT doc_id, generate_subscripts(word_list, 1) AS place, unnest(word_list) AS word, len(word_list) AS n
    FROM document_words
), phrases AS (
    SELECT doc_id, place,
        string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS phrase
    FROM numbered
    QUALIFY place + 4 <= n
), twice AS (
    SELECT doc_id, place FROM phrases QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered FROM twice, range(5) steps (step) GROUP BY 1
), measured AS (
    SELECT doc_id,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
        len(word_list) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(covered, 0) AS n_repeat_words,
        len(regexp_extract_all(body, '[\p{L}\p{M}]')) AS n_letters
    FROM document_words LEFT JOIN repeats USING (doc_id)
), judged AS (
    SELECT *,
        (if(n_words < 10, 1, 0)
         + if(5 * n_repeat_words > n_words, 2, 0)
         + if(10 * n_symbols > n_words, 4, 0)
         + if(10 * n_dup_lines > 3 * len(lines), 8, 0)
         + if(word_chars NOT BETWEEN 3 * n_words AND 10 * n_words, 16, 0)
         + if(10 * n_letters < 7 * word_chars, 32, 0)
         + if(n_words < 3 * len(lines), 64, 0))::BIGINT AS failures
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    failures % 4 > 0 AS base_failed, failures % 8 = 0 AND bit_count(failures) <= 1 AS kept, failures
FROM judged
