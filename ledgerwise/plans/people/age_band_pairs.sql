SELECT m.person_id AS m_id, m.name AS m_name, m.age AS m_age,
       f.person_id AS f_id, f.name AS f_name, f.age AS f_age
FROM people m JOIN people f ON m.age - f.age BETWEEN 0 AND 5
WHERE m.sex = 'M' AND f.sex = 'F'
