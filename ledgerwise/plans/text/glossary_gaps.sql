WITH piece AS (
  SELECT doc_id, unnest(string_split_regex(lower(line), '[\x00-\x20.,;:?!@#$%&()"/\\-]')) AS word FROM corpus_lines),
counts AS (SELECT word, count(*) AS n, count(DISTINCT doc_id) AS books FROM piece WHERE word <> '' GROUP BY word),
entry AS (
  SELECT DISTINCT lower(split_part(line, chr(9), 1)) AS source FROM glossary_lines
  WHERE NOT starts_with(line, '#') AND contains(line, chr(9)) AND split_part(line, chr(9), 1) <> ''),
gap AS (SELECT * FROM counts WHERE word NOT IN (SELECT source FROM entry)),
likely AS (
  SELECT word, source, length(word) AS w, length(source) AS s,
         len(list_filter(range(1, greatest(length(word), length(source)) + 1), lambda i: word[:i] = source[:i])) AS start
  FROM gap JOIN entry ON abs(length(word) - length(source)) <= 1 AND (word[1] = source[1] OR word[-1] = source[-1] OR length(word) < 3)),
near AS (
  SELECT word, list(source ORDER BY source) AS "similar" FROM likely
  WHERE substring(word, CAST(start + 1 + (w >= s)::int AS bigint)) = substring(source, CAST(start + 1 + (s >= w)::int AS bigint)) GROUP BY word)
SELECT word, n, books, coalesce("similar", []) AS "similar" FROM gap LEFT JOIN near USING (word)
