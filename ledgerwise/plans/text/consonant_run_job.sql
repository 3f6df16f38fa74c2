WITH words AS (
  SELECT DISTINCT unnest(regexp_extract_all(lower(line), '[a-z]+')) AS word FROM corpus_lines
), runs AS (
  SELECT word, CASE WHEN len(r) = 0 THEN ''
                    ELSE list_reduce(r, lambda a, x: CASE WHEN length(x) > length(a) THEN x ELSE a END) END AS run
  FROM (SELECT word, regexp_extract_all(word, '[bcdfghjklmnpqrstvxz]+') AS r FROM words)
)
SELECT word, run, CAST(length(run) AS INTEGER) AS length FROM runs
WHERE length(run) > 0 AND length(run) = (SELECT max(length(run)) FROM runs)
