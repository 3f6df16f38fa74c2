WITH ledger AS (
  SELECT * FROM bank_tx
  QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY batch_no, arrived_at) = 1
), booked AS (
  SELECT *, CAST(try_strptime("date", '%Y-%m-%d') AS DATE) AS day FROM ledger
  WHERE try_strptime("date", '%Y-%m-%d') IS NOT NULL AND amount IS NOT NULL
)
SELECT account_id, strftime(day, '%Y-%m') AS month, count(*) AS n,
       coalesce(sum(amount) FILTER (WHERE amount > 0), 0.0) AS credits,
       coalesce(sum(amount) FILTER (WHERE amount < 0), 0.0) AS debits,
       coalesce(sum(amount) FILTER (WHERE amount > 0), 0.0)
         + coalesce(sum(amount) FILTER (WHERE amount < 0), 0.0) AS net
FROM booked GROUP BY 1, 2
