-- Transaction files refused whole, with the reason.
WITH
-- include: transaction_load_steps
SELECT path, CASE WHEN status = 'unreadable' THEN 'unreadable' ELSE 'bad_record' END AS reason
FROM tx_verdicts
WHERE status <> 'accepted'
