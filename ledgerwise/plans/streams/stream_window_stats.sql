WITH ledger AS (
  SELECT * FROM bank_tx
  QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY batch_no, arrived_at) = 1
), debits AS (SELECT * FROM ledger WHERE amount IS NOT NULL AND amount < 0),
w AS (
  SELECT (floor(epoch_us(ts) / 2000000) - k) * 2000000 AS start_us, amount
  FROM debits, (SELECT unnest(range(0, 5)) AS k)
)
SELECT to_timestamp(CAST(start_us AS BIGINT) // 1000000) AS window_start,
       to_timestamp(CAST(start_us AS BIGINT) // 1000000 + 10) AS window_end,
       count(*) AS n, sum(amount) AS total, sum(amount) / count(*) AS mean
FROM w GROUP BY start_us
