SELECT src AS account_id FROM transfers WHERE src NOT IN (SELECT dst FROM transfers)
