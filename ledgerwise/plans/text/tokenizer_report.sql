WITH piece AS (
  SELECT 'space' AS tokenizer, true AS blanks, unnest(string_split(line, ' ')) AS word FROM corpus_lines
  UNION ALL
  SELECT 'plain', false, unnest(string_split_regex(line, '[ ,.:;?!@#()-]')) FROM corpus_lines
  UNION ALL
  SELECT 'tested', false, unnest(string_split_regex(lower(line), '[ .,;:?!@#$%&()"/\\-]')) FROM corpus_lines),
marked AS (SELECT *, NOT regexp_matches(word, '[^\x00-\x20]') AS blank FROM piece),
counts AS (SELECT tokenizer, word, blank, count(*) AS n FROM marked WHERE blanks OR NOT blank GROUP BY ALL)
SELECT tokenizer, CAST(sum(n) AS bigint) AS tokens, CAST(sum(CASE WHEN blank THEN n ELSE 0 END) AS bigint) AS blank_tokens,
       count(*) AS distinct_words, first(word ORDER BY n DESC, word) AS top_word, max(n) AS top_n
FROM counts GROUP BY tokenizer
