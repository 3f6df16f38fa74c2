SELECT person_id, name, CAST(length(name) AS INTEGER) AS length FROM people
