SELECT tx_id, account_id, ts, "date", "desc", amount, batch_no AS first_batch,
       count(*) OVER (PARTITION BY tx_id) AS copies
FROM bank_tx
QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY batch_no, arrived_at) = 1
