SELECT person_id, '#' || CAST(person_id AS VARCHAR) AS label FROM people
