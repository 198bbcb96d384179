-- Words on pages 10 to 45 that have text and four finite coordinates.
SELECT * REPLACE (regexp_replace(text, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS text)
FROM word_boxes
WHERE page BETWEEN 10 AND 45
  AND regexp_matches(word_boxes.text, '[^\s\v\x85\pZ]')
  AND isfinite(x0) AND isfinite(x1) AND isfinite(top) AND isfinite(bottom)
