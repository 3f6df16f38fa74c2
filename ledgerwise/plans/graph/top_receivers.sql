WITH e AS (SELECT DISTINCT src, dst, amount FROM transfers), d AS (SELECT dst AS account_id, count(*) AS degree FROM e GROUP BY dst)
SELECT CAST(row_number() OVER (ORDER BY degree DESC, account_id) AS INTEGER) AS rank, account_id, degree
FROM d ORDER BY degree DESC, account_id LIMIT 5
