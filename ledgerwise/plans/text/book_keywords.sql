WITH piece AS (
  SELECT doc_id, unnest(string_split_regex(lower(line), '[ .,;:?!@#$%&()"/\\-]')) AS word FROM corpus_lines),
counts AS (SELECT doc_id, word, count(*) AS n FROM piece WHERE regexp_matches(word, '[^\x00-\x20]') GROUP BY ALL),
scored AS (
  SELECT doc_id, word, n, count(*) OVER (PARTITION BY word) AS books,
         round(n * ln((SELECT count(DISTINCT doc_id) FROM corpus_lines) / count(*) OVER (PARTITION BY word)), 6) AS score
  FROM counts)
SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, word) AS rank, word, n, books, score
FROM scored WHERE score > 0 QUALIFY rank <= 10
