-- Connections with a non-empty credential (the default pattern matches every bank).
SELECT token_id, bank_name, credential_ref FROM bank_links WHERE length(credential_ref) > 0
