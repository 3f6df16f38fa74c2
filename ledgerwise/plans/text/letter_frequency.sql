WITH freq AS (
  SELECT letter, count(*) AS n FROM (
    SELECT unnest(regexp_extract_all(upper(replace(line, 'ß', 'ss')), '[A-Z]')) AS letter FROM corpus_lines)
  GROUP BY letter
)
SELECT letter, n FROM freq
