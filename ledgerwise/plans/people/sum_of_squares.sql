SELECT count(age) AS n, CAST(sum(CAST(age AS BIGINT) * age) AS BIGINT) AS sq_all,
       CAST(sum(CAST(age AS BIGINT) * age) FILTER (WHERE age % 2 <> 0) AS BIGINT) AS sq_odd FROM people
