WITH @order_versions
SELECT order_id, change_id, user_id, amount, status, updated_at FROM versions WHERE valid_to IS NULL
