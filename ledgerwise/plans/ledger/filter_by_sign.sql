WITH ledger AS (
  SELECT * FROM bank_tx
  QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY batch_no, arrived_at) = 1
)
SELECT tx_id, CASE WHEN amount > 0 THEN 'credit' ELSE 'debit' END AS side, amount
FROM ledger WHERE amount <> 0
