SELECT * FROM lake WHERE number IN (SELECT number_hash FROM granted)
