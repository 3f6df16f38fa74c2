WITH link AS (
  SELECT src, dst, count(*) AS n, sum(CAST(amount AS decimal(22, 6))) AS total
  FROM (SELECT DISTINCT src, dst, amount FROM transfers) WHERE src <> dst GROUP BY src, dst)
SELECT x.src AS a, y.src AS b, z.src AS c, x.n + y.n + z.n AS transfers,
       CAST(least(x.total, y.total, z.total) AS double) AS money
FROM link x JOIN link y ON x.dst = y.src JOIN link z ON y.dst = z.src AND z.dst = x.src
WHERE x.src < y.src AND x.src < z.src
