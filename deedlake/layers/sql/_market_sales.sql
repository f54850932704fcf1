SELECT * FROM {{_priced}} WHERE is_arms_length
