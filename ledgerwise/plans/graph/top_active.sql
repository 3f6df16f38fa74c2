WITH e AS (SELECT DISTINCT src, dst, amount FROM transfers), ends AS (SELECT src AS account_id FROM e UNION ALL SELECT dst FROM e),
d AS (SELECT account_id, count(*) AS degree FROM ends GROUP BY account_id)
SELECT CAST(row_number() OVER (ORDER BY degree DESC, account_id) AS INTEGER) AS rank, account_id, degree
FROM d ORDER BY degree DESC, account_id LIMIT 5
