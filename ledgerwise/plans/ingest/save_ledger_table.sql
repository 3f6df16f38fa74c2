SELECT tx_id, account_id, ts, CAST(try_strptime("date", '%Y-%m-%d') AS DATE) AS day, "desc", amount, batch_no
FROM bank_tx
QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY batch_no, arrived_at) = 1
