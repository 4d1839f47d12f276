SELECT u.number, u.signature, u.usage, u.timestamp_text, u.arrival_time,
       u.year, u.month, u.day, d.consent
FROM lake u LEFT JOIN decisions d ON u.number = d.number_hash
