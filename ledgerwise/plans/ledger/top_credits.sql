WITH ledger AS (
  SELECT * FROM bank_tx
  QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY batch_no, arrived_at) = 1
)
SELECT CAST(row_number() OVER (ORDER BY amount DESC, tx_id) AS INTEGER) AS rank,
       tx_id, "date", "desc", amount
FROM ledger WHERE amount > 0 ORDER BY amount DESC, tx_id LIMIT 10
