-- The whole signed statement table.
SELECT transaction_id, payeee, amount FROM card_statement
