WITH booked AS (
  SELECT *, CAST(amount AS decimal(22, 6)) AS exact, CAST(try_strptime(date, '%Y-%m-%d') AS date) AS day
  FROM (SELECT * FROM bank_tx QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY batch_no, arrived_at) = 1)
  WHERE regexp_full_match(date, '\d{4}-\d{2}-\d{2}') AND amount IS NOT NULL),
months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(day)), (SELECT max(arrived_at) FROM bank_tx)::timestamp, INTERVAL 1 month)) AS date) AS start
  FROM booked),
held AS (
  SELECT account_id, start, exact, arrived_at::timestamp >= start + INTERVAL 1 month AS late
  FROM months JOIN booked ON day < start + INTERVAL 1 month)
SELECT account_id, strftime(start, '%Y-%m') AS month, CAST(sum(CASE WHEN late THEN 0 ELSE exact END) AS double) AS reported,
       CAST(sum(exact) AS double) AS restated, count(*) FILTER (WHERE late) AS late_rows
FROM held GROUP BY account_id, start HAVING late_rows > 0
