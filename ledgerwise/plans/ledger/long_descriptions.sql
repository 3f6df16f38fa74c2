WITH ledger AS (
  SELECT * FROM bank_tx
  QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY batch_no, arrived_at) = 1
)
SELECT tx_id, "desc", CAST(length(regexp_replace("desc", '^\s+|\s+$', '', 'g')) AS INTEGER) AS len
FROM ledger
WHERE length(regexp_replace("desc", '^\s+|\s+$', '', 'g')) >= 100
