-- The stream ends where the batch ledger does.
SELECT account_id, net_movement, legs FROM account_net_movement
