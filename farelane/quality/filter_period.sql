SELECT * FROM clean WHERE year IN (2019, 2020) AND month BETWEEN 2 AND 6
