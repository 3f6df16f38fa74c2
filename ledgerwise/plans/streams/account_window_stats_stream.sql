WITH debits AS (
  SELECT account_id, epoch_us(ts) // 2000000 AS slot, CAST(amount AS decimal(22, 6)) AS exact
  FROM (SELECT * FROM bank_tx QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY batch_no, arrived_at) = 1)
  WHERE amount < 0),
held AS (SELECT account_id, 2 * (slot - back) AS start, exact FROM debits, range(5) AS earlier(back))
SELECT account_id, to_timestamp(start) AS window_start, to_timestamp(start + 10) AS window_end, count(*) AS n,
       CAST(sum(exact) AS double) AS total, CAST(sum(exact) AS double) / count(*) AS mean
FROM held GROUP BY account_id, start
