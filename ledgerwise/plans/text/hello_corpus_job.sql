WITH counts AS (
  SELECT word, count(*) AS n FROM (
    SELECT unnest(regexp_split_to_array(lower(line), '[ ,.?!;]')) AS word FROM corpus_lines)
  WHERE word <> '' GROUP BY word
)
SELECT 'lines' AS measure, CAST(NULL AS VARCHAR) AS word, count(*) AS n FROM corpus_lines
UNION ALL SELECT 'tokens', NULL, CAST(coalesce(sum(n), 0) AS BIGINT) FROM counts
UNION ALL SELECT 'distinct_words', NULL, count(*) FROM counts
UNION ALL SELECT * FROM (SELECT 'top', word, n FROM counts ORDER BY n DESC, word LIMIT 10)
