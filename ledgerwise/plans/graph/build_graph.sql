WITH e AS (SELECT DISTINCT src, dst, amount FROM transfers), ends AS (
  SELECT src AS account_id FROM e UNION ALL SELECT dst FROM e WHERE dst <> src
)
SELECT account_id, count(*) AS n_edges FROM ends GROUP BY account_id
