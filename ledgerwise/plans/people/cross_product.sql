SELECT a.letter AS a_letter, b.letter AS b_letter, a.code || ' ' || b.code AS code
FROM letter_codes a, letter_codes b
