WITH ledger AS (
  SELECT * FROM bank_tx QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY batch_no, arrived_at) = 1),
booked AS (
  SELECT account_id, tx_id, ts, "desc", amount, CAST(amount AS decimal(22, 6)) AS exact,
         CAST(try_strptime(date, '%Y-%m-%d') AS date) AS day
  FROM ledger WHERE regexp_full_match(date, '\d{4}-\d{2}-\d{2}') AND amount IS NOT NULL),
entry AS (
  SELECT *, strftime(day, '%Y-%m') AS month,
         sum(exact) OVER (PARTITION BY account_id ORDER BY day, ts, tx_id ROWS UNBOUNDED PRECEDING) AS balance
  FROM booked WHERE day IS NOT NULL),
numbered AS (SELECT *, row_number() OVER (PARTITION BY account_id, month ORDER BY day, ts, tx_id) AS line_no FROM entry),
months AS (
  SELECT account_id, month, count(*) AS n, sum(exact) AS net, arg_max(balance, line_no) AS balance
  FROM numbered GROUP BY account_id, month)
SELECT account_id, month, line_no, 'entry' AS kind, tx_id, day, "desc", amount, CAST(balance AS double) AS balance FROM numbered
UNION ALL
SELECT account_id, month, 0, 'opening', NULL, NULL, NULL, NULL, CAST(balance - net AS double) FROM months
UNION ALL
SELECT account_id, month, n + 1, 'closing', NULL, NULL, NULL, CAST(net AS double), CAST(balance AS double) FROM months
