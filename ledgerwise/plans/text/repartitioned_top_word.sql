WITH counts AS (
  SELECT word, count(*) AS n FROM (
    SELECT unnest(regexp_split_to_array(lower(line), '[ ,.:;?!\-@#()*"_/]+')) AS word FROM corpus_lines)
  WHERE word <> '' GROUP BY word
), top AS (SELECT word, n FROM counts ORDER BY n DESC, word LIMIT 1)
SELECT p AS partitions, word, n FROM top, (SELECT CAST(unnest([2, 4, 6, 8]) AS INTEGER) AS p)
