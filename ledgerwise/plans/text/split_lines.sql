SELECT doc_id, line_no,
       CASE WHEN s = '' THEN CAST([] AS VARCHAR[]) ELSE regexp_split_to_array(s, '[ ,.?!;]') END AS tokens
FROM (SELECT doc_id, line_no, regexp_replace(lower(line), '[ ,.?!;]+$', '') AS s FROM corpus_lines)
