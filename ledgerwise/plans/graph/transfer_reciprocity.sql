WITH e AS (SELECT DISTINCT src, dst, amount FROM transfers),
p AS (SELECT src, dst, count(*) AS n, sum(amount) AS total FROM e WHERE src <> dst GROUP BY src, dst)
SELECT x.src AS a, x.dst AS b, x.n AS n_ab, x.total AS sum_ab, y.n AS n_ba, y.total AS sum_ba
FROM p x JOIN p y ON x.src = y.dst AND x.dst = y.src
WHERE x.src < x.dst
