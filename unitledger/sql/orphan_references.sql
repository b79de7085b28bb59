-- Codes that point at no master row.
SELECT 'item_code' AS reference_column, item_code AS code, CAST(count(*) AS BIGINT) AS row_count
FROM movements WHERE item_code IS NULL OR item_code NOT IN (SELECT code FROM masters) GROUP BY item_code
UNION ALL
SELECT 'location_code', location_code, count(*)
FROM movements WHERE location_code IS NULL OR location_code NOT IN (SELECT code FROM masters) GROUP BY location_code
UNION ALL
SELECT 'parent_code', parent_code, count(*)
FROM masters WHERE parent_code IS NULL OR (parent_code <> 0 AND parent_code NOT IN (SELECT code FROM masters)) GROUP BY parent_code
UNION ALL
SELECT 'alt_group_code', alt_group_code, count(*)
FROM masters WHERE alt_group_code <> 0 AND alt_group_code NOT IN (SELECT code FROM masters) GROUP BY alt_group_code
