WITH changed AS {{_changed_bronze}}
SELECT * FROM {{town_yearly_stats of changed}}
