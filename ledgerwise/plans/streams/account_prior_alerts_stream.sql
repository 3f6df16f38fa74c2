WITH ledger AS (
  SELECT * FROM bank_tx
  QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY batch_no, arrived_at) = 1
), debits AS (SELECT * FROM ledger WHERE amount IS NOT NULL AND amount < 0),
prior AS (
  SELECT account_id, tx_id, batch_no, ts, amount,
         count(*) OVER w AS prior_n, sum(amount) OVER w AS prior_s
  FROM debits
  WINDOW w AS (PARTITION BY account_id ORDER BY batch_no, ts, tx_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT account_id, tx_id, batch_no, ts, amount, prior_n,
       CASE WHEN prior_n > 0 THEN prior_s / prior_n END AS prior_mean
FROM prior
WHERE abs(amount) > 1.33 * abs(coalesce(CASE WHEN prior_n > 0 THEN prior_s / prior_n END, 0.0))
