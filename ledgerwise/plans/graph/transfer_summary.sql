WITH e AS (SELECT DISTINCT src, dst, amount FROM transfers)
SELECT (SELECT count(*) FROM e) AS n, t.src, t.dst, t.amount
FROM (SELECT 1 AS k) one
LEFT JOIN (SELECT src, dst, amount FROM e ORDER BY amount DESC, src, dst LIMIT 1) t ON true
