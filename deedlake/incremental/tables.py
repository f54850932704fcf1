"""Tables written by the incremental jobs in addition to the main silver and gold tables."""

from deedlake.schemas import BRONZE, CHANGE_FEED, RAW_FIELDS, SILVER, Field, Table

LATEST_SALES = Table(
    "silver",
    "sales_latest",
    "Silver with its key enforced: the last filing of each serial number",
    (*SILVER.fields, Field("filings", "bigint", "Rows filed under the serial number")),
    key=("serial_number",),
)

SALE_HISTORY = Table(
    "silver",
    "sale_history",
    "Every filed version of every sale",
    (
        *RAW_FIELDS,
        Field("version_no", "int", "Position among the sale's versions, from 1"),
        Field("valid_from", "timestamp", "When the version was loaded"),
        Field("valid_to", "timestamp", "When the next version was loaded"),
        Field("is_current", "boolean", "Whether this is the last version"),
    ),
    key=("serial_number", "version_no"),
)

SNAPSHOT_CHANGES = Table(
    "bronze",
    "snapshot_changes",
    "Rows that the last full release inserted and deleted",
    (*CHANGE_FEED.fields_named("change_action"), *RAW_FIELDS),
)

RELOAD_FEED = Table(
    "bronze",
    "reload_changes",
    "The last full release as one delivery of the change feed",
    CHANGE_FEED.fields,
)

REJECTED_INCREMENT = Table(
    "bronze",
    "rejected_increment",
    "Rows of the last upserted increment that had no usable serial number",
    BRONZE.fields,
)
