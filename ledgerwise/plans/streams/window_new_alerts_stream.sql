WITH valid AS (
  SELECT line_id, batch_no,
         regexp_extract(line, '^([^,]*),([^,]*),\s*([+-]?[0-9]+(?:\.[0-9]+)?)\s*$', 1) AS "date",
         regexp_extract(line, '^([^,]*),([^,]*),\s*([+-]?[0-9]+(?:\.[0-9]+)?)\s*$', 2) AS "desc",
         CAST(regexp_extract(line, '^([^,]*),([^,]*),\s*([+-]?[0-9]+(?:\.[0-9]+)?)\s*$', 3) AS DOUBLE) AS amount
  FROM tx_feed_lines
  WHERE regexp_full_match(line, '([^,]*),([^,]*),\s*([+-]?[0-9]+(?:\.[0-9]+)?)\s*')
), debits AS (SELECT * FROM valid WHERE amount < 0), parts AS (SELECT batch_no, count(*) AS n, sum(amount) AS s FROM debits GROUP BY batch_no),
win AS (SELECT p.batch_no, sum(q.n) AS n, sum(q.s) AS s FROM parts p JOIN parts q
        ON q.batch_no BETWEEN p.batch_no - 4 AND p.batch_no GROUP BY p.batch_no)
SELECT d.line_id, d.batch_no, d."date", d."desc", d.amount,
       CAST(floor(100 * abs(d.amount / (w.s / w.n))) AS BIGINT) AS pct
FROM debits d JOIN win w USING (batch_no)
WHERE abs(d.amount) > 1.33 * abs(w.s / w.n)
