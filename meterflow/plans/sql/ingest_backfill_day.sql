SELECT * FROM bus_rows WHERE year = 2025 AND month = 4 AND day = 3
