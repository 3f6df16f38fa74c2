SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n FROM (
  SELECT word, count(*) AS n FROM (
    SELECT unnest(regexp_split_to_array(lower(line), '\s+')) AS word FROM corpus_lines)
  WHERE word <> '' GROUP BY word)
ORDER BY n DESC, word LIMIT 10
