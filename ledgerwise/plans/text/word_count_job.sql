SELECT word, count(*) AS n FROM (
  SELECT unnest(regexp_split_to_array(lower(line), '[ .,;:\-?!@#$%&()"/\\]+')) AS word FROM corpus_lines)
WHERE word <> '' GROUP BY word
