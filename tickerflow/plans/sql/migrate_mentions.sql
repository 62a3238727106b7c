-- The typed mentions table as stored.
SELECT * FROM mentions
