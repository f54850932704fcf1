"""Schema definitions for the bronze, silver and gold tables."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

SOURCE_LABEL = "OPEN_DATA"
MONEY = "decimal(12,2)"
VOLUME = "decimal(24,2)"

_NOW = "current_timestamp()"
_TODAY = "current_date()"


@dataclass(frozen=True)
class Field:
    """A column definition. `default` is the SQL expression used when a writer omits the column."""

    name: str
    data_type: str
    comment: str
    default: str | None = None


@dataclass(frozen=True)
class Table:
    """A table definition. The key is declared but not enforced; see `deedlake.quality.keys`."""

    layer: str
    name: str
    comment: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    partition_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def data_columns(self) -> list[str]:
        """Column names excluding the audit columns, which have defaults."""
        return [field.name for field in self.fields if field.default is None]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.data_type}" for field in self.fields)

    def fields_named(self, *names: str) -> tuple[Field, ...]:
        fields_by_name = {field.name: field for field in self.fields}
        return tuple(fields_by_name[name] for name in names)

    def conform(self, df: DataFrame, as_of: datetime | None = None) -> DataFrame:
        """Select and cast the declared columns by name, using defaults for missing audit columns.

        `as_of` overrides the current date and timestamp for reproducible loads.
        """
        input_columns = set(df.columns)

        def resolve_column(field: Field) -> Column:
            if field.name in input_columns or field.default is None:
                return col(field.name)
            if as_of is not None and field.default in (_NOW, _TODAY):
                return lit(as_of)
            return expr(field.default)

        return df.select(
            *[
                resolve_column(field).cast(field.data_type).alias(field.name)
                for field in self.fields
            ]
        )


CREATED_AT = Field("created_at", "timestamp", "When the row was computed", _NOW)

RAW_FIELDS = (
    Field("serial_number", "string", "Number under which the town filed the sale"),
    Field("list_year", "string", "Assessment year, 1 October to 30 September"),
    Field("date_recorded", "string", "Day the deed was recorded, as month/day/year"),
    Field("town", "string", "Town that filed the sale"),
    Field("address", "string", "Street address within the town"),
    Field("assessed_value", "string", "Valuation by the town, in dollars"),
    Field("sale_amount", "string", "Price paid, in dollars"),
    Field("sales_ratio", "string", "Valuation over price, as filed"),
    Field("property_type", "string", "Kind of property"),
    Field("residential_type", "string", "Kind of home"),
    Field("non_use_code", "string", "Why the price is not a market price"),
    Field("assessor_remarks", "string", "Free text from the town"),
    Field("opm_remarks", "string", "Free text from the state"),
    Field("location", "string", "Coordinates, as POINT (longitude latitude)"),
)
SALE_COLUMNS = [field.name for field in RAW_FIELDS]

# Source CSV header for each column. All but `opm_remarks` are the title-cased column name.
CSV_HEADERS = {name: name.replace("_", " ").title() for name in SALE_COLUMNS} | {
    "opm_remarks": "OPM remarks"
}

BRONZE = Table(
    "bronze",
    "raw_sales",
    "Sale filings as text, one row per source record",
    (
        *RAW_FIELDS,
        Field("load_timestamp", "timestamp", "When the row was loaded", _NOW),
        Field(
            "source_file",
            "string",
            "Route by which the row arrived",
            f"'{SOURCE_LABEL}'",
        ),
    ),
)

CHANGE_FEED = Table(
    "bronze",
    "raw_sales_changes",
    "Delivered changes to the bronze rows; a change may come late or twice",
    (
        Field("change_id", "bigint", "Identifies the change across redeliveries"),
        Field("changed_at", "timestamp", "When the change was committed"),
        Field("batch_no", "int", "Delivery that brought the change"),
        Field("change_action", "string", "INSERT or DELETE"),
        Field("is_update", "boolean", "Whether this is one half of an update"),
        *RAW_FIELDS,
    ),
)

SILVER = Table(
    "silver",
    "sales_validated",
    "Typed and scored filings; those that fail a check are flagged, not dropped",
    (
        *BRONZE.fields_named("serial_number"),
        Field("list_year", "int", "Assessment year, 1 October to 30 September"),
        Field("date_recorded", "date", "Day the deed was recorded"),
        Field("sale_year", "int", "Year of date_recorded"),
        Field("sale_month", "int", "Month of date_recorded"),
        Field("sale_quarter", "int", "Quarter of date_recorded"),
        Field("town", "string", "Filing town, in capitals"),
        *BRONZE.fields_named("address"),
        Field("assessed_value", MONEY, "Valuation by the town, in dollars"),
        Field("sale_amount", MONEY, "Price paid, in dollars"),
        Field("sales_ratio", "double", "Valuation over price, as filed"),
        Field(
            "price_per_ratio",
            "double",
            "Price over the filed ratio, if that is positive",
        ),
        Field("property_type", "string", "Kind of property, in capitals"),
        Field("residential_type", "string", "Kind of home, in capitals"),
        *BRONZE.fields_named(
            "non_use_code", "assessor_remarks", "opm_remarks", "location"
        ),
        Field("is_valid_sale", "boolean", "Passes the amount, date and town checks"),
        Field("is_arms_length", "boolean", "Has no non-use code"),
        Field(
            "data_quality_score",
            "int",
            "25 points each for amount, date, town and address",
        ),
        Field("processed_timestamp", "timestamp", "When the row was typed", _NOW),
    ),
    key=("serial_number",),
)

# Silver schema for lakes that support merges. Partitioning lets a merge skip unaffected years,
# and the hash key matches rows to their raw filing, whose exact text is lost in type casting.
MERGEABLE_SILVER = replace(
    SILVER,
    fields=(
        *SILVER.fields,
        Field("filing_key", "binary", "Digest of the 14 raw fields"),
    ),
    partition_by="sale_year",
)

APPLIED_CHANGES = Table(
    "silver",
    "applied_changes",
    "Every change merged into silver since its last full snapshot",
    (
        *CHANGE_FEED.fields_named("change_id"),
        *MERGEABLE_SILVER.fields_named("filing_key", "sale_year"),
        Field("delta", "bigint", "Copies inserted, or deleted if negative"),
        Field(
            "opening_copies", "bigint", "Copies of the filing before its first change"
        ),
    ),
    partition_by="sale_year",
)

_YEAR = Field("year", "int", "Calendar year of the sales")
_TOTAL_SALES = Field("total_sales", "bigint", "How many sales the row covers")

TOWN_YEARLY_STATS = Table(
    "gold",
    "town_yearly_stats",
    "Market sales per town and year",
    (
        *SILVER.fields_named("town"),
        _YEAR,
        _TOTAL_SALES,
        Field("total_volume", "decimal(18,2)", "Sum of the prices"),
        Field("avg_sale_price", MONEY, "Mean price"),
        Field("median_sale_price", MONEY, "Exact median price"),
        Field("min_sale_price", MONEY, "Lowest price"),
        Field("max_sale_price", MONEY, "Highest price"),
        Field("avg_assessed_value", MONEY, "Mean of the known valuations"),
        Field("avg_sales_ratio", "double", "Mean of the known filed ratios"),
        CREATED_AT,
    ),
    key=("town", "year"),
)

PROPERTY_TYPE_TRENDS = Table(
    "gold",
    "property_type_trends",
    "Prices per kind of property and quarter",
    (
        *SILVER.fields_named("property_type", "residential_type"),
        _YEAR,
        Field("quarter", "int", "Calendar quarter of the sales"),
        _TOTAL_SALES,
        Field("avg_price", MONEY, "Mean price"),
        Field("median_price", MONEY, "Exact median price"),
        Field(
            "price_growth_yoy",
            "double",
            "Percent change of the mean from four rows back",
        ),
        CREATED_AT,
    ),
    key=("property_type", "residential_type", "year", "quarter"),
)

MONTHLY_PRICE_INDEX = Table(
    "gold",
    "monthly_price_index",
    "Mean price per kind of property and month, against the base year",
    (
        _YEAR,
        Field("month", "int", "Calendar month of the sales"),
        *SILVER.fields_named("property_type"),
        Field("avg_price", MONEY, "Mean price"),
        Field("sales_volume", "bigint", "How many sales the row covers"),
        Field("price_index", "double", "Mean price in percent of the base price"),
        Field("mom_change", "double", "Percent change of the index from one row back"),
        Field(
            "yoy_change", "double", "Percent change of the index from twelve rows back"
        ),
        CREATED_AT,
    ),
    key=("year", "month", "property_type"),
)

MARKET_SUMMARY = Table(
    "gold",
    "market_summary",
    "Headline figures for the whole market",
    (
        Field("metric_name", "string", "What is measured"),
        Field(
            "metric_value", "variant", "A number, or an object with earliest and latest"
        ),
        Field("metric_date", "date", "Day for which the figure holds", _TODAY),
        CREATED_AT,
    ),
    key=("metric_name",),
)

GOLD_TABLES = (
    TOWN_YEARLY_STATS,
    PROPERTY_TYPE_TRENDS,
    MONTHLY_PRICE_INDEX,
    MARKET_SUMMARY,
)

LAYER_COMMENTS = {
    "bronze": "Filings as they arrived",
    "silver": "Filings typed, checked and scored",
    "gold": "Statistics ready for analysts",
}
