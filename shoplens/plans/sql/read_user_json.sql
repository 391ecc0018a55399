SELECT CASE WHEN json_type(line, '$.user_id') IN ('BIGINT', 'UBIGINT') THEN try_cast(line ->> '$.user_id' AS BIGINT) END AS user_id,
       CASE WHEN json_type(line, '$.username') = 'VARCHAR' THEN line ->> '$.username' END AS username,
       CASE WHEN json_type(line, '$.age') IN ('BIGINT', 'UBIGINT') THEN try_cast(line ->> '$.age' AS BIGINT) END AS age
FROM user_json
WHERE line <> '' AND json_valid(line) AND json_type(line) = 'OBJECT'
