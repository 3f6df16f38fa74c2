WITH ledger AS (
  SELECT * FROM bank_tx
  QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY batch_no, arrived_at) = 1
), points AS (SELECT tx_id, account_id, amount FROM ledger WHERE amount IS NOT NULL), d AS (
  SELECT tx_id, account_id, amount,
         abs(amount + 274.76) AS d0, abs(amount + 21.98) AS d1, abs(amount - 510.72) AS d2, abs(amount - 1696.50) AS d3
  FROM points
), a AS (
  SELECT tx_id, account_id, amount,
         CASE WHEN d0 <= d1 AND d0 <= d2 AND d0 <= d3 THEN 0
              WHEN d1 <= d2 AND d1 <= d3 THEN 1
              WHEN d2 <= d3 THEN 2 ELSE 3 END AS cluster
  FROM d
)
SELECT tx_id, account_id, amount, CASE cluster WHEN 0 THEN -274.76 ELSE 1696.50 END AS center
FROM a WHERE cluster IN (0, 3)
