SELECT * FROM profile WHERE number IN (SELECT number_hash FROM granted)
