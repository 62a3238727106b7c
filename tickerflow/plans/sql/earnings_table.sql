-- The typed earnings table.
SELECT * FROM quarters
