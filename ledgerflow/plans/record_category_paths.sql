-- Each delivered record's category path joined with ', '.
SELECT DISTINCT ON (path, pos) path, pos, array_to_string(category, ', ') AS category FROM txn_records
