SELECT p.person_id, p.name, p.age, p.age BETWEEN 13 AND 19 AS teen,
       CASE WHEN p.age BETWEEN 13 AND 19 THEN 'y' WHEN p.age IS NOT NULL THEN 'n' END AS teen_yn,
       CASE WHEN p.sex = 'M' AND p.age IS NOT NULL THEN
              (SELECT count(*) FROM people f WHERE f.sex = 'F' AND p.age - f.age BETWEEN 0 AND 5)
            WHEN p.sex = 'F' AND p.age IS NOT NULL THEN
              (SELECT count(*) FROM people m WHERE m.sex = 'M' AND m.age - p.age BETWEEN 0 AND 5)
            ELSE 0 END AS n_pairs
FROM people p
