-- Path of every item group to its root, with broken and circular chains.
WITH RECURSIVE groups AS (
    SELECT code, name, parent_code FROM masters WHERE master_type = 5
),
walk(code, at_code, parent_code, codes, names) AS (
    SELECT code, code, parent_code, [code], [coalesce(name, '')] FROM groups
    UNION ALL
    SELECT w.code, g.code, g.parent_code, list_append(w.codes, g.code), list_append(w.names, coalesce(g.name, ''))
    FROM walk w JOIN groups g ON g.code = w.parent_code
    WHERE w.parent_code <> 0 AND NOT list_contains(w.codes, g.code)
),
ends AS (
    SELECT code, arg_max(at_code, len(codes)) AS at_code, arg_max(parent_code, len(codes)) AS parent_code,
           arg_max(codes, len(codes)) AS codes, arg_max(names, len(codes)) AS names
    FROM walk GROUP BY code
),
classified AS (
    SELECT e.*,
           CASE WHEN e.parent_code = 0 THEN 'ok'
                WHEN e.parent_code IN (SELECT code FROM groups) AND list_contains(e.codes, e.parent_code) THEN 'cycle'
                ELSE 'broken' END AS status
    FROM ends e
)
SELECT code, status,
       CASE WHEN status = 'ok' THEN at_code END AS root_code,
       CASE WHEN status = 'ok' THEN CAST(len(codes) - 1 AS INTEGER) END AS depth,
       CASE WHEN status = 'ok' THEN array_to_string(list_reverse(names), ' > ') END AS path
FROM classified
