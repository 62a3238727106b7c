SELECT * FROM listed
