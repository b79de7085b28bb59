-- Net stock and movement count per group including all groups beneath it.
WITH RECURSIVE groups AS (
    SELECT code, name, parent_code FROM masters WHERE master_type = 5
),
walk(code, at_code, parent_code, codes) AS (
    SELECT code, code, parent_code, [code] FROM groups
    UNION ALL
    SELECT w.code, g.code, g.parent_code, list_append(w.codes, g.code)
    FROM walk w JOIN groups g ON g.code = w.parent_code
    WHERE w.parent_code <> 0 AND NOT list_contains(w.codes, g.code)
),
ends AS (
    SELECT code, arg_max(parent_code, len(codes)) AS parent_code, arg_max(codes, len(codes)) AS codes
    FROM walk GROUP BY code
),
ok AS (
    SELECT code, codes, CAST(len(codes) - 1 AS INTEGER) AS depth FROM ends WHERE parent_code = 0
),
item_rows AS (
    SELECT m.qty, i.parent_code AS group_code
    FROM movements m JOIN masters i ON i.code = m.item_code AND i.master_type = 6
),
credited AS (
    SELECT a.code, sum(r.qty) AS net_qty, count(*) AS movement_count
    FROM item_rows r JOIN ok g ON g.code = r.group_code
    CROSS JOIN LATERAL (SELECT unnest(g.codes) AS code) a
    GROUP BY a.code
)
SELECT o.code, gr.name, o.depth, CAST(c.net_qty AS DECIMAL(28, 3)) AS net_qty,
       CAST(coalesce(c.movement_count, 0) AS BIGINT) AS movement_count
FROM ok o JOIN groups gr ON gr.code = o.code LEFT JOIN credited c ON c.code = o.code
