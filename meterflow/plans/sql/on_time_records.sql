SELECT number, signature, usage, event_time, arrival_time, delay
FROM consenting WHERE event_time IS NOT NULL AND delay <= 100
