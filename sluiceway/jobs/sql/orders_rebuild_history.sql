WITH @order_versions
SELECT order_id, valid_from, valid_to, change_id, user_id, amount, status FROM versions
