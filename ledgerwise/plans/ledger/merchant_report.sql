WITH booked AS (
  SELECT *, CAST(amount AS decimal(22, 6)) AS exact, CAST(try_strptime(date, '%Y-%m-%d') AS date) AS day
  FROM (SELECT * FROM bank_tx QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY batch_no, arrived_at) = 1)
  WHERE regexp_full_match(date, '\d{4}-\d{2}-\d{2}') AND amount IS NOT NULL),
described AS (SELECT *, trim("desc", ' ') AS text FROM booked WHERE day IS NOT NULL),
card AS (
  SELECT account_id, strftime(day, '%Y-%m') AS month, exact, regexp_matches(text, '^Card Purchase [0-9]+ ') AS bought,
         trim(CASE WHEN regexp_matches(text, '^Card Purchase [0-9]+ ')
                   THEN substring(regexp_replace(text, '^Card Purchase [0-9]+ ', ''), 1, 26)
                   ELSE string_split(substring(text, 25), ' MEMO: ')[1] END, ' ') AS merchant
  FROM described WHERE regexp_matches(text, '^Card Purchase [0-9]+ ') OR starts_with(text, 'Refund, card purchase - '))
SELECT merchant, month, count(*) FILTER (WHERE bought) AS purchases,
       CAST(coalesce(-sum(exact) FILTER (WHERE bought), 0) AS double) AS spent, count(*) FILTER (WHERE NOT bought) AS refunds,
       CAST(coalesce(sum(exact) FILTER (WHERE NOT bought), 0) AS double) AS refunded, count(DISTINCT account_id) AS accounts
FROM card WHERE merchant <> '' GROUP BY merchant, month
