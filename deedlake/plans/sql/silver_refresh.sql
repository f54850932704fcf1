SELECT * FROM {{_silver}}
