WITH ledger AS (
  SELECT * FROM bank_tx
  QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY batch_no, arrived_at) = 1
)
SELECT account_id, count(amount) FILTER (WHERE amount < 0) AS n,
       coalesce(sum(amount) FILTER (WHERE amount < 0), 0.0) AS total,
       coalesce(sum(amount) FILTER (WHERE amount < 0) / nullif(count(amount) FILTER (WHERE amount < 0), 0), 0.0) AS mean
FROM ledger GROUP BY account_id
