SELECT person_id, name, CASE WHEN age BETWEEN 13 AND 19 THEN 'y' WHEN age IS NOT NULL THEN 'n' END AS teen FROM people
