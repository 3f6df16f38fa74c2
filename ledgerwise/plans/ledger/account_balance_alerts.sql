WITH ledger AS (
  SELECT * FROM bank_tx
  QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY batch_no, arrived_at) = 1
), booked AS (
  SELECT account_id, CAST(try_strptime("date", '%Y-%m-%d') AS DATE) AS day, amount FROM ledger
  WHERE try_strptime("date", '%Y-%m-%d') IS NOT NULL AND amount IS NOT NULL
), bal AS (
  SELECT account_id, day, sum(sum(amount)) OVER (PARTITION BY account_id ORDER BY day) AS balance
  FROM booked GROUP BY account_id, day
), prior AS (
  SELECT account_id, day, lag(balance) OVER (PARTITION BY account_id ORDER BY day) AS previous, balance FROM bal
)
SELECT account_id, day, previous, balance FROM prior
WHERE balance < 0 AND coalesce(previous, 0.0) >= 0
