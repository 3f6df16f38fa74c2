WITH e AS (SELECT DISTINCT src, dst, amount FROM transfers WHERE amount > 990)
SELECT concat(src, '_', dst, '_', CAST(round(amount * 100) AS BIGINT)) AS edge_id, src, dst, amount FROM e
