WITH debits AS (
  SELECT account_id, tx_id, batch_no, amount, CAST(amount AS decimal(22, 6)) AS exact
  FROM (SELECT * FROM bank_tx QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY batch_no, arrived_at) = 1)
  WHERE amount < 0),
ends AS (SELECT unnest(range(min(batch_no), max(batch_no) + 1)) AS window_end FROM bank_tx),
held AS (
  SELECT *, sum(exact) OVER w AS total, count(*) OVER w AS n
  FROM ends JOIN debits ON batch_no BETWEEN window_end - 2 AND window_end
  WINDOW w AS (PARTITION BY account_id, window_end))
SELECT window_end, account_id, tx_id, batch_no, amount,
       CAST(CAST(abs(exact) * 100000000 * n AS hugeint) // CAST(abs(total) * 1000000 AS hugeint) AS bigint) AS pct
FROM held WHERE abs(exact) * 100 * n > 133 * abs(total)
