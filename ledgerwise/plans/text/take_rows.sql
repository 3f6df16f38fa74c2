SELECT doc_id, line_no, line FROM corpus_lines ORDER BY doc_id, line_no LIMIT 10 OFFSET 0
