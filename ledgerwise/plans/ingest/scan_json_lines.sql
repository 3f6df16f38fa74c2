WITH valid AS (
  SELECT line_id, j->>'date' AS "date", j->>'desc' AS "desc", CAST(j->>'amount' AS DOUBLE) AS amount
  FROM (SELECT line_id, TRY_CAST(line AS JSON) AS j FROM tx_json_lines WHERE json_valid(line) AND line <> '')
  WHERE json_type(j, '$.date') = 'VARCHAR' AND json_type(j, '$.desc') = 'VARCHAR'
    AND json_type(j, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'INTEGER', 'HUGEINT')
)
SELECT line_id, "date", "desc", amount FROM valid
