-- uses: referenced_accounts
SELECT * FROM referenced_accounts WHERE length(name) <= 100 AND coalesce(length(sis_id), 0) <= 256
