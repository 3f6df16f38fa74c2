WITH ledger AS (
  SELECT * FROM bank_tx
  QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY batch_no, arrived_at) = 1
), points AS (SELECT tx_id, account_id, amount FROM ledger WHERE amount IS NOT NULL)
SELECT tx_id, [amount] AS features FROM points
