WITH ledger AS (
  SELECT * FROM bank_tx
  QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY batch_no, arrived_at) = 1
), booked AS (
  SELECT *, CAST(try_strptime("date", '%Y-%m-%d') AS DATE) AS day FROM ledger
  WHERE try_strptime("date", '%Y-%m-%d') IS NOT NULL AND amount IS NOT NULL
), rounded AS (
  SELECT day, tx_id, CAST(floor(amount + 0.5) AS BIGINT) AS amount FROM booked
)
SELECT day, CAST(rank AS INTEGER) AS rank, tx_id, amount FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY amount, tx_id) AS rank
  FROM rounded WHERE amount < 0)
WHERE rank <= 3
