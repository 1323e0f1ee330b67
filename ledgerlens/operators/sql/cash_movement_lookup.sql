-- Account 1's cash movements, as the account-clustered layout returns them.
SELECT id, user_id, action_type, amount, created_at FROM fiat_transactions WHERE user_id = 1
