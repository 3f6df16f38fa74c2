WITH ledger AS (
  SELECT * FROM bank_tx
  QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY batch_no, arrived_at) = 1
)
SELECT tx_id, strftime(CAST(try_strptime("date", '%Y-%m-%d') AS DATE), '%Y-%m') AS month, amount
FROM ledger WHERE try_strptime("date", '%Y-%m-%d') IS NOT NULL
