-- One primary name per code.
SELECT code, min(name) AS name FROM aliases WHERE name_kind = 1 GROUP BY code
