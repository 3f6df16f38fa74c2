WITH valid AS (
  SELECT line_id, batch_no,
         regexp_extract(line, '^([^,]*),([^,]*),\s*([+-]?[0-9]+(?:\.[0-9]+)?)\s*$', 1) AS "date",
         regexp_extract(line, '^([^,]*),([^,]*),\s*([+-]?[0-9]+(?:\.[0-9]+)?)\s*$', 2) AS "desc",
         CAST(regexp_extract(line, '^([^,]*),([^,]*),\s*([+-]?[0-9]+(?:\.[0-9]+)?)\s*$', 3) AS DOUBLE) AS amount
  FROM tx_feed_lines
  WHERE regexp_full_match(line, '([^,]*),([^,]*),\s*([+-]?[0-9]+(?:\.[0-9]+)?)\s*')
)
SELECT 'count' AS section, CAST(NULL AS INTEGER) AS rank, CAST(NULL AS BIGINT) AS line_id,
       CAST(NULL AS VARCHAR) AS "date", CAST(NULL AS VARCHAR) AS "desc", CAST(NULL AS DOUBLE) AS amount,
       count(*) AS n FROM valid
UNION ALL
SELECT * FROM (SELECT 'top_credit', CAST(row_number() OVER (ORDER BY amount DESC, line_id) AS INTEGER) AS r,
                      line_id, "date", "desc", amount, CAST(NULL AS BIGINT) FROM valid WHERE amount > 0)
WHERE r <= 10
UNION ALL
SELECT * FROM (SELECT 'top_debit', CAST(row_number() OVER (ORDER BY amount, line_id) AS INTEGER) AS r,
                      line_id, "date", "desc", amount, CAST(NULL AS BIGINT) FROM valid WHERE amount < 0)
WHERE r <= 10
UNION ALL
SELECT 'long_desc', CAST(row_number() OVER (ORDER BY length(regexp_replace("desc", '^\s+|\s+$', '', 'g')) DESC, line_id) AS INTEGER),
       line_id, "date", "desc", amount, CAST(NULL AS BIGINT)
FROM valid WHERE length(regexp_replace("desc", '^\s+|\s+$', '', 'g')) >= 100
