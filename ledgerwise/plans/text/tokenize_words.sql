SELECT doc_id, line_no, CAST(unnest(range(len(arr))) AS INTEGER) AS pos, unnest(arr) AS word FROM (
  SELECT doc_id, line_no,
         list_filter(regexp_split_to_array(lower(line), '[ .,;:\-?!@#$%&()"/\\]+'), lambda x: x <> '') AS arr
  FROM corpus_lines)
