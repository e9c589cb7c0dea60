-- Each delivered record's datetimes as UTC wall time truncated to seconds.
SELECT DISTINCT ON (path, pos) path, pos,
       CAST(date_trunc('second', timezone('UTC', TRY_CAST(datetime AS TIMESTAMPTZ))) AS TIMESTAMP) AS datetime,
       CAST(date_trunc('second', timezone('UTC', TRY_CAST(authorized_datetime AS TIMESTAMPTZ))) AS TIMESTAMP) AS authorized_datetime
FROM txn_records
