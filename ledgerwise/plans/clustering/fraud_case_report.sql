WITH ledger AS (
  SELECT tx_id, account_id, batch_no, amount, CAST(amount AS decimal(22, 6)) AS exact
  FROM (SELECT * FROM bank_tx QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY batch_no, arrived_at) = 1)
  WHERE amount IS NOT NULL),
debits AS (
  SELECT tx_id, exact,
         sum(exact) OVER up_to AS total, count(*) OVER up_to AS n
  FROM ledger WHERE amount < 0
  WINDOW up_to AS (PARTITION BY account_id ORDER BY batch_no RANGE UNBOUNDED PRECEDING)),
tested AS (
  SELECT l.tx_id, l.account_id, l.amount,
         coalesce(abs(d.exact) * 100 * d.n > 133 * abs(d.total), false) AS by_mean,
         l.exact <= -148.37 OR l.exact > 1103.61 AS by_cluster
  FROM ledger l LEFT JOIN debits d USING (tx_id)),
flagged AS (SELECT *, count(*) OVER (PARTITION BY account_id) AS account_flags FROM tested WHERE by_mean OR by_cluster),
edges AS (SELECT DISTINCT src, dst, amount FROM transfers),
received AS (SELECT dst AS account_id, count(*) AS received FROM edges GROUP BY dst),
sent AS (SELECT src AS account_id, count(*) AS sent FROM edges GROUP BY src)
SELECT tx_id, account_id, amount, by_mean, by_cluster, account_flags,
       coalesce(received, 0) AS received, coalesce(sent, 0) AS sent
FROM flagged LEFT JOIN received USING (account_id) LEFT JOIN sent USING (account_id)
