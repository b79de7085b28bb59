-- Codes held by more than one master row.
SELECT code, CAST(count(*) AS BIGINT) AS copies, list_sort(list(name) FILTER (WHERE name IS NOT NULL)) AS names
FROM masters GROUP BY code HAVING count(*) > 1
