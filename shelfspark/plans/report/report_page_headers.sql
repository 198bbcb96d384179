-- Pages with a header line whose topmost band of labels is complete, and their column boundaries.
WITH banded AS (
    SELECT *, round_even(top / 3, 0) AS band, lower(text) AS word FROM usable_words
), band_texts AS (
    SELECT doc_id, page, string_agg(word, ' ' ORDER BY x0, word_no) AS line FROM banded GROUP BY doc_id, page, band
), top_labels AS (
    SELECT * FROM banded
    WHERE word IN ('brand', 'name', 'description', 'tar', 'nic', 'co')
    QUALIFY band = min(band) OVER (PARTITION BY doc_id, page)
), starts AS (
    SELECT doc_id, page,
           min(x0) FILTER (word IN ('brand', 'name')) AS brand,
           min(x0) FILTER (word = 'description') AS description,
           min(x0) FILTER (word = 'tar') AS tar,
           min(x0) FILTER (word = 'nic') AS nic,
           min(x0) FILTER (word = 'co') AS co,
           max(bottom) AS header_bottom
    FROM top_labels
    GROUP BY doc_id, page
    HAVING count(DISTINCT word) = 6
)
SELECT doc_id, page,
       (brand + description) / 2 AS brand_end, (description + tar) / 2 AS desc_end,
       (tar + nic) / 2 AS tar_end, (nic + co) / 2 AS nic_end, header_bottom
FROM starts
SEMI JOIN (
    SELECT * FROM band_texts WHERE regexp_matches(line, '\bbrand\s+name\b.*\bdescription\b.*\btar\b.*\bnic\b.*\bco\b')
) USING (doc_id, page)
