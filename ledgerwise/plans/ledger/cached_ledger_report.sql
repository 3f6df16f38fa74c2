WITH ledger AS (
  SELECT * FROM bank_tx
  QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY batch_no, arrived_at) = 1
)
SELECT 'count' AS section, CAST(NULL AS INTEGER) AS rank, CAST(NULL AS BIGINT) AS tx_id,
       CAST(NULL AS DOUBLE) AS amount, count(*) AS n FROM ledger
UNION ALL
SELECT * FROM (
  SELECT 'top_credit', CAST(row_number() OVER (ORDER BY amount DESC, tx_id) AS INTEGER), tx_id, amount, NULL
  FROM ledger WHERE amount > 0 ORDER BY amount DESC, tx_id LIMIT 10)
UNION ALL
SELECT * FROM (
  SELECT 'top_debit', CAST(row_number() OVER (ORDER BY amount, tx_id) AS INTEGER), tx_id, amount, NULL
  FROM ledger WHERE amount < 0 ORDER BY amount, tx_id LIMIT 10)
