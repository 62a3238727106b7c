SELECT ipo_year, count(*) AS listings FROM listed WHERE ipo_year IS NOT NULL GROUP BY ipo_year
