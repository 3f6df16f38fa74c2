WITH ledger AS (
  SELECT * FROM bank_tx
  QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY batch_no, arrived_at) = 1
)
SELECT count(*) AS n_rows, count(amount) AS n, sum(amount) AS total,
       min(amount) AS lo, max(amount) AS hi
FROM ledger
