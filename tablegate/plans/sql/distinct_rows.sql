SELECT DISTINCT * FROM people
