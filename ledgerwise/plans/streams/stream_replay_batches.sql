SELECT tx_id, account_id, ts, "date", "desc", amount, batch_no, arrived_at FROM bank_tx
