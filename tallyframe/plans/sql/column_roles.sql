-- Role of each staff data column from its stored type.
SELECT CAST(column_index AS INTEGER) - 1 AS position, name AS "column",
       CASE WHEN type IN ('BIGINT', 'INTEGER', 'SMALLINT', 'TINYINT', 'DOUBLE', 'FLOAT') OR type LIKE 'DECIMAL%' THEN 'numeric'
            WHEN type = 'VARCHAR' THEN 'categorical' ELSE 'other' END AS role
FROM (SELECT row_number() OVER () AS column_index, column_name AS name, column_type AS type
      FROM (DESCRIBE SELECT * FROM staff_records))
WHERE name <> 'row_no'
