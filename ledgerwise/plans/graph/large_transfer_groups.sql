WITH RECURSIVE
edges AS (SELECT DISTINCT src, dst, amount FROM transfers WHERE amount > 990),
ends AS (SELECT src AS a, dst AS b FROM edges UNION SELECT dst, src FROM edges),
reach AS (SELECT a, a AS b FROM ends UNION SELECT r.a, e.b FROM reach r JOIN ends e ON r.b = e.a),
member AS (SELECT a AS account_id, min(b) AS group_id FROM reach GROUP BY a)
SELECT account_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_accounts,
       (SELECT count(*) FROM edges JOIN member s ON s.account_id = src WHERE s.group_id = m.group_id) AS group_transfers,
       (SELECT count(*) FROM edges WHERE dst = m.account_id) AS received
FROM member m
