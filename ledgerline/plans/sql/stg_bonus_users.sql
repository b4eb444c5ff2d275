SELECT id, order_user_id FROM bonus_users
