SELECT user_id, ${age_label} AS age_group, ${gender_label} AS gender FROM users
