WITH ledger AS (
  SELECT * FROM bank_tx
  QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY batch_no, arrived_at) = 1
), booked AS (
  SELECT *, CAST(try_strptime("date", '%Y-%m-%d') AS DATE) AS day FROM ledger
  WHERE try_strptime("date", '%Y-%m-%d') IS NOT NULL AND amount IS NOT NULL
), series AS (
  SELECT day, sum(sum(amount)) OVER (ORDER BY day) AS balance FROM booked GROUP BY day
), numbered AS (
  SELECT row_number() OVER (ORDER BY day) AS row_no, day, balance FROM series
)
SELECT row_no, day, balance FROM numbered WHERE (row_no - 1) % 10 = 0
