SELECT person_id, name, sex, age FROM people WHERE age BETWEEN 13 AND 19
