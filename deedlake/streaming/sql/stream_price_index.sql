SELECT * FROM {{monthly_price_index}}
