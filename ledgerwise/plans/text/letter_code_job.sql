WITH freq AS (
  SELECT letter, count(*) AS n FROM (
    SELECT unnest(regexp_extract_all(upper(replace(line, 'ß', 'ss')), '[A-Z]')) AS letter FROM corpus_lines)
  GROUP BY letter
), joined AS (
  SELECT f.letter, f.n,
         CAST(length(c.code) - length(replace(c.code, '.', '')) + 3 * (length(c.code) - length(replace(c.code, '-', ''))) AS INTEGER) AS duration
  FROM freq f JOIN letter_codes c ON f.letter = c.letter
)
SELECT 'letter' AS kind, letter AS l_letter, n AS l_n, duration AS l_duration,
       CAST(NULL AS VARCHAR) AS r_letter, CAST(NULL AS BIGINT) AS r_n, CAST(NULL AS INTEGER) AS r_duration
FROM joined
UNION ALL
SELECT 'inversion', l.letter, l.n, l.duration, r.letter, r.n, r.duration
FROM joined l JOIN joined r ON r.n > l.n AND r.duration > l.duration
