"""Definitions of the tables written only by streaming jobs."""

from deedlake.schemas import (
    BRONZE,
    CREATED_AT,
    MONEY,
    SILVER,
    TOWN_YEARLY_STATS,
    VOLUME,
    Field,
    Table,
)

STREAMED_BRONZE = Table(
    "bronze",
    "raw_sales_streamed",
    "Sale filings as text, appended as their files land",
    (
        Field("file_id", "bigint", "The file that held the record"),
        *BRONZE.fields,
        Field("load_no", "bigint", "The micro-batch that loaded the row", "0"),
    ),
    partition_by="load_no",
)

DISTINCT_FILINGS = Table(
    "bronze", "distinct_filings", "Bronze without unchanged resends", BRONZE.fields
)

TOWN_NET_CHANGES = Table(
    "gold",
    "town_net_changes",
    "How the change feed has moved each town's market sales",
    (
        *TOWN_YEARLY_STATS.fields_named("town", "year"),
        Field("inserted", "bigint", "Sales inserted"),
        Field("deleted", "bigint", "Sales deleted"),
        Field("net_sales", "bigint", "Inserted minus deleted sales"),
        Field("net_volume", VOLUME, "Inserted minus deleted dollars"),
        CREATED_AT,
    ),
    key=("town", "year"),
)

LOAD_QUALITY = Table(
    "gold",
    "weekly_load_quality",
    "Volume, validity and lateness of the bronze rows per week and route",
    (
        Field("week_start", "date", "Monday of the week of loading, in UTC"),
        Field("source_file", "string", "Route by which the rows arrived"),
        Field("record_count", "bigint", "Rows loaded"),
        Field("no_serial", "bigint", "Rows with a null serial number"),
        Field("valid_sales", "bigint", "Valid silver rows"),
        Field(
            "late_filings", "bigint", "Silver rows loaded long after they were recorded"
        ),
        Field("avg_quality_score", "decimal(5,2)", "Mean score of the silver rows"),
        CREATED_AT,
    ),
    key=("week_start", "source_file"),
)

PRICE_ALERTS = Table(
    "gold",
    "price_alerts",
    "Market sales priced far from their town's published median",
    (
        *SILVER.fields_named("serial_number", "town", "date_recorded", "sale_amount"),
        Field("benchmark_year", "int", "Latest published year up to that of the sale"),
        Field("benchmark_median", MONEY, "The town's median price in that year"),
        Field("alert", "string", "high or low"),
        CREATED_AT,
    ),
)
