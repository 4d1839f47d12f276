-- Views every reference query may use (DuckDB dialect).
-- Timestamps are naive UTC throughout; local fields go through Europe/Rome.
lake AS (
  SELECT * REPLACE (timezone('UTC', arrival_time) AS arrival_time) FROM usage_records),
-- typed: the lake without stray headers, event time read as Rome wall clock.
typed AS (
  SELECT number, signature, usage,
         CASE WHEN regexp_full_match(timestamp_text, '\d{2}/\d{2}/\d{4}-\d{2}:\d{2}:\d{2}')
              THEN timezone('UTC', timezone('Europe/Rome', try_strptime(timestamp_text, '%d/%m/%Y-%H:%M:%S')))
         END AS event_time,
         arrival_time, year, month, day
  FROM lake
  WHERE number IS DISTINCT FROM 'number'),
typed_full AS (
  SELECT number, signature, usage, event_time,
         CAST(hour(timezone('Europe/Rome', timezone('UTC', event_time))) AS INTEGER) AS hour,
         CAST(floor(epoch(arrival_time)) - epoch(event_time) AS BIGINT) AS delay,
         arrival_time, year, month, day
  FROM typed),
decisions AS (
  SELECT number, md5(number) AS number_hash, consent,
         coalesce(consent = 'yes', false) AS consents
  FROM consent_entries
  WHERE number IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY number ORDER BY line_no DESC) = 1),
granted AS (
  SELECT number_hash FROM decisions WHERE consents),
consenting AS (
  SELECT * FROM typed_full WHERE number IN (SELECT number_hash FROM granted)),
daily AS (
  SELECT year, month, day, number, signature, hour,
         sum(usage) AS total_usage, count(*) AS records
  FROM typed_full
  GROUP BY ALL),
profile AS (
  SELECT year, month, number, signature, hour, avg(total_usage) AS average_usage
  FROM daily
  GROUP BY ALL),
-- bus_checked: every bus message with its decoded body and first failing rule.
bus_checked AS (
  SELECT message_id, timezone('UTC', publish_time) AS publish_time,
         timezone('UTC', delivery_time) AS delivery_time, body, fields,
         CASE WHEN regexp_full_match(fields[4], '\d{2}/\d{2}/\d{4}-\d{2}:\d{2}:\d{2}')
              THEN timezone('UTC', timezone('Europe/Rome', try_strptime(fields[4], '%d/%m/%Y-%H:%M:%S')))
         END AS event_time,
         CASE WHEN body IS NULL THEN 'encoding'
              WHEN body = 'number,signature,usage,timestamp' THEN 'header'
              WHEN len(fields) <> 4 THEN 'field_count'
              WHEN NOT (fields[3] = '' OR regexp_full_match(fields[3], '[+-]?(\d+(\.\d*)?|\.\d+)'))
                   THEN 'usage'
              WHEN NOT regexp_full_match(fields[4], '\d{2}/\d{2}/\d{4}-\d{2}:\d{2}:\d{2}')
                   OR try_strptime(fields[4], '%d/%m/%Y-%H:%M:%S') IS NULL THEN 'timestamp'
         END AS reason
  FROM (SELECT *, try(decode(data)) AS body, string_split(try(decode(data)), ',') AS fields
        FROM bus_messages)),
-- bus_rows: lake rows the ingest files for the valid messages.
bus_rows AS (
  SELECT md5(fields[1]) AS number, fields[2] AS signature,
         CASE WHEN fields[3] = '' THEN NULL ELSE CAST(fields[3] AS DOUBLE) END AS usage,
         event_time, delivery_time AS arrival_time,
         year(d) AS year, month(d) AS month, day(d) AS day
  FROM (SELECT *, CAST(timezone('Europe/Rome', timezone('UTC', delivery_time)) AS DATE) AS d
        FROM bus_checked WHERE reason IS NULL))
