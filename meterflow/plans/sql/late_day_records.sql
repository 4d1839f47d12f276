SELECT number, signature, usage, event_time, arrival_time, event_date, file_date,
       CAST(file_date - event_date AS INTEGER) AS days_late
FROM (SELECT *, CAST(timezone('Europe/Rome', timezone('UTC', event_time)) AS DATE) AS event_date,
             make_date(year, month, day) AS file_date
      FROM typed_full WHERE event_time IS NOT NULL)
WHERE file_date > event_date
