WITH words AS (
  SELECT DISTINCT unnest(regexp_extract_all(lower(line), '[a-z]+')) AS word FROM corpus_lines
), groups AS (
  SELECT array_to_string(list_sort(string_split(word, '')), '') AS signature,
         list_sort(list(word)) AS words, CAST(count(*) AS INTEGER) AS size
  FROM words WHERE length(word) >= 7 GROUP BY 1 HAVING count(*) >= 2
)
SELECT 'group' AS kind, signature, words, size FROM groups
UNION ALL SELECT * FROM (SELECT 'largest', signature, words, size FROM groups ORDER BY size DESC, signature LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'longest', signature, words, size FROM groups
                         ORDER BY length(signature) DESC, size DESC, signature LIMIT 1)
