WITH booked AS (
  SELECT *, CAST(amount AS decimal(22, 6)) AS exact, CAST(try_strptime(date, '%Y-%m-%d') AS date) AS day
  FROM (SELECT * FROM bank_tx QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY batch_no, arrived_at) = 1)
  WHERE regexp_full_match(date, '\d{4}-\d{2}-\d{2}') AND amount IS NOT NULL),
totals AS (SELECT account_id, day, sum(exact) AS net FROM booked WHERE day IS NOT NULL GROUP BY ALL),
followed AS (
  SELECT account_id, CAST(unnest(generate_series(min(day), (SELECT max(day) FROM totals), INTERVAL 1 day)) AS date) AS day
  FROM totals GROUP BY account_id),
daily AS (
  SELECT account_id, day, sum(coalesce(net, 0)) OVER (PARTITION BY account_id ORDER BY day) AS balance
  FROM followed LEFT JOIN totals USING (account_id, day))
SELECT account_id, strftime(day, '%Y-%m') AS month, count(*) AS days, CAST(sum(balance) AS double) / count(*) AS average,
       CAST(min(balance) AS double) AS lowest, CAST(arg_max(balance, day) AS double) AS closing
FROM daily GROUP BY account_id, month
