WITH valid AS (
  SELECT line_id, batch_no,
         regexp_extract(line, '^([^,]*),([^,]*),\s*([+-]?[0-9]+(?:\.[0-9]+)?)\s*$', 1) AS "date",
         regexp_extract(line, '^([^,]*),([^,]*),\s*([+-]?[0-9]+(?:\.[0-9]+)?)\s*$', 2) AS "desc",
         CAST(regexp_extract(line, '^([^,]*),([^,]*),\s*([+-]?[0-9]+(?:\.[0-9]+)?)\s*$', 3) AS DOUBLE) AS amount
  FROM tx_feed_lines
  WHERE regexp_full_match(line, '([^,]*),([^,]*),\s*([+-]?[0-9]+(?:\.[0-9]+)?)\s*')
), debits AS (SELECT * FROM valid WHERE amount < 0), ends AS (
  SELECT unnest(range(min(batch_no), max(batch_no) + 1)) AS window_end FROM tx_feed_lines
), w AS (SELECT e.window_end, d.* FROM ends e JOIN debits d ON d.batch_no BETWEEN e.window_end - 2 AND e.window_end),
st AS (SELECT window_end, count(*) AS n, sum(amount) AS s FROM w GROUP BY window_end)
SELECT w.window_end, w.line_id, w.batch_no, w."date", w."desc", w.amount,
       CAST(floor(100 * abs(w.amount / (st.s / st.n))) AS BIGINT) AS pct
FROM w JOIN st USING (window_end)
WHERE abs(w.amount) > 1.33 * abs(st.s / st.n)
