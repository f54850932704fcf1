SELECT
    *,
    make_timestamp(epoch_us(raw.load_timestamp))::DATE AS loaded_on,
    loaded_on - date_recorded AS delay
FROM {{_checked}}
