WITH ledger AS (
  SELECT * FROM bank_tx
  QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY batch_no, arrived_at) = 1
), debits AS (SELECT * FROM ledger WHERE amount IS NOT NULL AND amount < 0),
parts AS (SELECT account_id, batch_no, count(*) AS n, sum(amount) AS s FROM debits GROUP BY 1, 2),
win AS (SELECT p.account_id, p.batch_no, sum(q.n) AS n, sum(q.s) AS s FROM parts p JOIN parts q
        ON q.account_id = p.account_id AND q.batch_no BETWEEN p.batch_no - 4 AND p.batch_no GROUP BY 1, 2)
SELECT d.account_id, d.tx_id, d.batch_no, d.amount, CAST(floor(100 * abs(d.amount / (w.s / w.n))) AS BIGINT) AS pct
FROM debits d JOIN win w USING (account_id, batch_no)
WHERE abs(d.amount) > 1.33 * abs(w.s / w.n)
