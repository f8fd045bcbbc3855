WITH {feeds}
SELECT * FROM clean
