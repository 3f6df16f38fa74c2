SELECT src AS account_id FROM transfers INTERSECT SELECT dst FROM transfers
