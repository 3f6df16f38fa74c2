SELECT src AS account_id FROM transfers UNION ALL SELECT dst FROM transfers
