WITH glossary AS (
  SELECT split_part(line, chr(9), 1) AS source,
         arg_max(split_part(line, chr(9), 2), line_no) AS target,
         max(line_no) AS line_no
  FROM glossary_lines
  WHERE NOT starts_with(line, '#') AND strpos(line, chr(9)) > 0 AND split_part(line, chr(9), 1) <> ''
  GROUP BY 1
), pieces AS (
  SELECT doc_id, line_no, unnest(range(len(arr))) AS pos, unnest(arr) AS piece FROM (
    SELECT doc_id, line_no,
           regexp_split_to_array(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS arr
    FROM corpus_lines)
), translated AS (
  SELECT p.doc_id, p.line_no, p.pos, p.piece, coalesce(g.target, p.piece) AS word,
         g.target IS NOT NULL AS known
  FROM pieces p LEFT JOIN glossary g ON p.piece = g.source
)
SELECT doc_id, line_no, string_agg(word, ' ' ORDER BY pos) AS translated
FROM translated GROUP BY doc_id, line_no
