SELECT * FROM bus_rows
