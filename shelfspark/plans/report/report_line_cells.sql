-- The words below each header, as lines of five cells.
WITH placed AS (
    SELECT *, (x0 + x1) / 2 AS x, (top + bottom) / 2 AS y,
           CASE WHEN x < brand_end THEN 1 WHEN x < desc_end THEN 2 WHEN x < tar_end THEN 3
                WHEN x < nic_end THEN 4 ELSE 5 END AS cell
    FROM usable_words JOIN report_page_headers USING (doc_id, page)
)
SELECT doc_id, page, round_even(5 * y, 0)::BIGINT AS line_key,
       coalesce(string_agg(text, ' ' ORDER BY x0, word_no) FILTER (cell = 1), '') AS brand,
       coalesce(string_agg(text, ' ' ORDER BY x0, word_no) FILTER (cell = 2), '') AS description,
       coalesce(string_agg(text, ' ' ORDER BY x0, word_no) FILTER (cell = 3), '') AS tar,
       coalesce(string_agg(text, ' ' ORDER BY x0, word_no) FILTER (cell = 4), '') AS nic,
       coalesce(string_agg(text, ' ' ORDER BY x0, word_no) FILTER (cell = 5), '') AS co
FROM placed
WHERE y > header_bottom + 1
GROUP BY ALL
