SELECT person_id, name, age BETWEEN 13 AND 19 AS teen FROM people
