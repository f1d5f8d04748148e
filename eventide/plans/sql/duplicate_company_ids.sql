SELECT id, count(*) AS copies, count(DISTINCT size) AS sizes, min(size) AS min_size, max(size) AS max_size FROM companies GROUP BY id HAVING count(*) > 1
