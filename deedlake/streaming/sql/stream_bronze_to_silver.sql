SELECT * FROM {{silver_refresh}}
