WITH split AS (
    SELECT doc_id, source, string_split(text, chr(10)) AS line_list,
        count(*) OVER (PARTITION BY source) AS site_pages
    FROM documents
), numbered AS (
    SELECT doc_id, source, site_pages, generate_subscripts(line_list, 1) AS place, unnest(line_list) AS line
    FROM split
), trimmed AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content FROM numbered
), judged AS (
    SELECT doc_id, place, line, count(DISTINCT doc_id) OVER (PARTITION BY source, content) AS line_pages,
        content != '' AND line_pages >= 3 AND 100 * line_pages > site_pages AS dropped
    FROM trimmed
)
SELECT doc_id, source,
    if(count(line) = 0, NULL,
       coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS text,
    count(*) FILTER (dropped) AS n_dropped_lines
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY 1, 2
