WITH ledger AS (
  SELECT * FROM bank_tx
  QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY batch_no, arrived_at) = 1
), debits AS (SELECT * FROM ledger WHERE amount IS NOT NULL AND amount < 0),
parts AS (SELECT account_id, batch_no, count(*) AS n, sum(amount) AS s FROM debits GROUP BY 1, 2),
cum AS (SELECT account_id, batch_no, sum(n) OVER (PARTITION BY account_id ORDER BY batch_no) AS n,
               sum(s) OVER (PARTITION BY account_id ORDER BY batch_no) AS s FROM parts)
SELECT d.account_id, d.tx_id, d.batch_no, d.amount, CAST(floor(100 * abs(d.amount / (c.s / c.n))) AS BIGINT) AS pct
FROM debits d JOIN cum c USING (account_id, batch_no)
WHERE abs(d.amount) > 1.33 * abs(c.s / c.n)
