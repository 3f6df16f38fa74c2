WITH words AS (
  SELECT DISTINCT unnest(regexp_extract_all(lower(line), '[a-z]+')) AS word FROM corpus_lines
)
SELECT word, CAST(length(word) AS INTEGER) AS length FROM words WHERE length(word) >= 7
