WITH counts AS (
  SELECT word, count(*) AS n FROM (
    SELECT unnest(regexp_split_to_array(lower(line), '[ ,.:;?!\-@#()*"_/]+')) AS word FROM corpus_lines)
  WHERE word <> '' GROUP BY word
), kw AS (SELECT unnest(['if', 'and', 'but', 'ta', 'en']) AS word)
SELECT 'keyword' AS measure, kw.word, coalesce(c.n, 0) AS n FROM kw LEFT JOIN counts c USING (word)
UNION ALL SELECT * FROM (SELECT 'most_frequent', word, n FROM counts ORDER BY n DESC, word LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'longest', word, n FROM counts ORDER BY length(word) DESC, word LIMIT 1)
