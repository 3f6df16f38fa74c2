WITH glossary AS (
  SELECT split_part(line, chr(9), 1) AS source,
         arg_max(split_part(line, chr(9), 2), line_no) AS target,
         max(line_no) AS line_no
  FROM glossary_lines
  WHERE NOT starts_with(line, '#') AND strpos(line, chr(9)) > 0 AND split_part(line, chr(9), 1) <> ''
  GROUP BY 1
)
SELECT source, target, line_no FROM glossary
