-- Dates and datetimes of current transactions as ISO text.
WITH
-- include: transaction_load_steps
SELECT transaction_id,
       strftime(date, '%Y-%m-%d') AS date_text,
       strftime(authorized_date, '%Y-%m-%d') AS authorized_date_text,
       strftime(datetime, '%Y-%m-%dT%H:%M:%SZ') AS datetime_text,
       strftime(authorized_datetime, '%Y-%m-%dT%H:%M:%SZ') AS authorized_datetime_text
FROM tx_versions
WHERE next_import_id IS NULL
