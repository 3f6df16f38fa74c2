WITH valid AS (
  SELECT line_id, batch_no,
         regexp_extract(line, '^([^,]*),([^,]*),\s*([+-]?[0-9]+(?:\.[0-9]+)?)\s*$', 1) AS "date",
         regexp_extract(line, '^([^,]*),([^,]*),\s*([+-]?[0-9]+(?:\.[0-9]+)?)\s*$', 2) AS "desc",
         CAST(regexp_extract(line, '^([^,]*),([^,]*),\s*([+-]?[0-9]+(?:\.[0-9]+)?)\s*$', 3) AS DOUBLE) AS amount
  FROM tx_feed_lines
  WHERE regexp_full_match(line, '([^,]*),([^,]*),\s*([+-]?[0-9]+(?:\.[0-9]+)?)\s*')
), debits AS (SELECT * FROM valid WHERE amount < 0), batches AS (SELECT DISTINCT batch_no FROM tx_feed_lines),
parts AS (SELECT b.batch_no, count(d.amount) AS n, coalesce(sum(d.amount), 0.0) AS s
          FROM batches b LEFT JOIN debits d USING (batch_no) GROUP BY b.batch_no),
cum AS (SELECT batch_no, sum(n) OVER (ORDER BY batch_no) AS n, sum(s) OVER (ORDER BY batch_no) AS s FROM parts)
SELECT batch_no, CAST(n AS BIGINT) AS n, s AS total, CASE WHEN n = 0 THEN 0.0 ELSE s / n END AS mean FROM cum
