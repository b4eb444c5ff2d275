SELECT id, name, bonus_percent, min_payment_threshold FROM bonus_ranks
