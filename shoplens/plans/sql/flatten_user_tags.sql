WITH g AS (
  SELECT line,
         CASE WHEN json_type(line, '$.user_id') IN ('BIGINT', 'UBIGINT')
              THEN try_cast(line ->> '$.user_id' AS BIGINT) END AS user_id,
         json_type(line, '$.tags') AS kind
  FROM user_json WHERE line <> '' AND json_valid(line) AND json_type(line) = 'OBJECT'
),
t AS (
  SELECT user_id, CAST(json_extract(line, '$.tags') AS VARCHAR) AS tag FROM g WHERE kind = 'VARCHAR'
  UNION ALL
  SELECT user_id, unnest(json_extract(line, '$.tags[*]')) AS tag FROM g WHERE kind = 'ARRAY'
)
SELECT user_id, json_extract_string(tag, '$') AS tag FROM t WHERE json_type(tag) = 'VARCHAR'
