-- The clean orders table.
SELECT * FROM clean
