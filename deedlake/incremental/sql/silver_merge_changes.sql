WITH changed AS {{_changed_bronze}}
SELECT * FROM {{_silver of changed}}
