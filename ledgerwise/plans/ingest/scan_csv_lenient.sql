WITH valid AS (
  SELECT line_id, batch_no,
         regexp_extract(line, '^([^,]*),([^,]*),\s*([+-]?[0-9]+(?:\.[0-9]+)?)\s*$', 1) AS "date",
         regexp_extract(line, '^([^,]*),([^,]*),\s*([+-]?[0-9]+(?:\.[0-9]+)?)\s*$', 2) AS "desc",
         CAST(regexp_extract(line, '^([^,]*),([^,]*),\s*([+-]?[0-9]+(?:\.[0-9]+)?)\s*$', 3) AS DOUBLE) AS amount
  FROM tx_feed_lines
  WHERE regexp_full_match(line, '([^,]*),([^,]*),\s*([+-]?[0-9]+(?:\.[0-9]+)?)\s*')
)
SELECT line_id, batch_no, "date", "desc", amount FROM valid
