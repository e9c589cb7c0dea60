-- Each delivered record's amount and coordinates as half-up fixed point.
SELECT DISTINCT ON (path, pos) path, pos,
       TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(10,2)) AS amount,
       TRY_CAST(CAST(location.lat AS VARCHAR) AS DECIMAL(10,7)) AS lat,
       TRY_CAST(CAST(location.lon AS VARCHAR) AS DECIMAL(10,7)) AS lon
FROM txn_records
