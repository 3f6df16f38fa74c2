WITH ledger AS (
  SELECT * FROM bank_tx
  QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY batch_no, arrived_at) = 1
), booked AS (
  SELECT *, CAST(try_strptime("date", '%Y-%m-%d') AS DATE) AS day FROM ledger
  WHERE try_strptime("date", '%Y-%m-%d') IS NOT NULL AND amount IS NOT NULL
)
SELECT account_id, day, sum(amount) AS amount,
       sum(sum(amount)) OVER (PARTITION BY account_id ORDER BY day) AS balance
FROM booked GROUP BY account_id, day
