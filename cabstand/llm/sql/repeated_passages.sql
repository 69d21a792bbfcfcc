WITH numbered AS (
    SELECT doc_id, generate_subscripts(word_list, 1) AS place, unnest(word_list) AS word, len(word_list) AS n
    FROM document_words
), phrases AS (
    SELECT *,
        string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS phrase
    FROM numbered
), judged AS (
    SELECT *, place + 12 <= n AND min(doc_id) OVER (PARTITION BY phrase) < doc_id AS seen FROM phrases
), marked AS (
    SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY 1
