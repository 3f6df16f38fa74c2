SELECT letter, code,
       CAST(length(code) - length(replace(code, '.', '')) + 3 * (length(code) - length(replace(code, '-', ''))) AS INTEGER) AS duration
FROM letter_codes
