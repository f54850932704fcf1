SELECT * REPLACE (NULL::DOUBLE AS price_growth_yoy) FROM {{property_type_trends}}
