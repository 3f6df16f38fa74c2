SELECT DISTINCT src, dst, amount FROM transfers
