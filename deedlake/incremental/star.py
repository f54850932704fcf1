"""Star schema of valid sales for dashboards, with property, type and date dimensions.

Loads are append-only, so surrogate keys are stable. Each load writes new dimension members first,
then its facts as a single partition. Interrupted loads can be retried; completed loads are skipped.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, xxhash64

from deedlake import scratch
from deedlake.functions.text import address_key
from deedlake.layers.silver import filter_valid_sales
from deedlake.operators.rows import null_safe_join, union_all, with_offsets
from deedlake.plans.threads import run_concurrently
from deedlake.schemas import SILVER, Field, Table
from deedlake.sources.lake import Lake


@dataclass(frozen=True)
class Dimension:
    """A dimension with one row per `fields` combination in the facts. Null and '' are distinct."""

    name: str
    fields: tuple[Field, ...]

    @property
    def id(self) -> str:
        return f"{self.name}_id"

    @property
    def first_load(self) -> str:
        return f"{self.name}_first_load"

    @property
    def values(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def table(self) -> Table:
        columns = (
            Field(self.id, "bigint", "Identifies the member for good"),
            *self.fields,
            Field(self.first_load, "int", "The first load with a fact of this member"),
        )
        return Table(
            "gold",
            f"dim_{self.name}",
            f"The {self.name} of a sale",
            columns,
            (self.id,),
        )


_ADDRESS_KEY = Field("address_key", "string", "Address in capitals, with single spaces")
DIMENSIONS = (
    Dimension("property", (*SILVER.fields_named("town"), _ADDRESS_KEY)),
    Dimension("type", SILVER.fields_named("property_type", "residential_type")),
    Dimension(
        "date",
        SILVER.fields_named("date_recorded", "sale_year", "sale_quarter", "sale_month"),
    ),
)
_MEASURES = ("sale_amount", "assessed_value", "is_arms_length")

FACTS = Table(
    "gold",
    "fact_sales",
    "One row per valid filing, repeats and corrections included",
    (
        Field("load_no", "int", "The load that brought the fact"),
        *SILVER.fields_named("serial_number"),
        *(dimension.table.fields[0] for dimension in DIMENSIONS),
        *SILVER.fields_named(*_MEASURES),
    ),
    partition_by="load_no",
)


def load_facts(lake: Lake, silver: DataFrame, load_no: int) -> None:
    """Append valid `silver` rows to the fact table. `load_no` must increase with each new load."""
    completed_loads = lake.partitions(FACTS)
    if load_no in completed_loads:
        return
    if load_no < max(completed_loads, default=load_no):
        raise ValueError(f"Load {load_no} cannot follow load {max(completed_loads)}")

    dimension_columns = [
        column for dimension in DIMENSIONS for column in dimension.values
    ]
    valid_sales = filter_valid_sales(silver).withColumn(
        "address_key", address_key(col("address"))
    )
    facts = scratch.materialize(
        valid_sales.select("serial_number", *dimension_columns, *_MEASURES)
    )
    jobs = {
        dim: partial(_insert_dimension_members, lake, dim, facts, load_no)
        for dim in DIMENSIONS
    }
    lookups = dict(run_concurrently(lake.spark, jobs))
    for dimension in DIMENSIONS:
        facts = null_safe_join(facts, lookups[dimension], dimension.values)
    lake.add_partition(FACTS, facts, load_no)


def check_referential_integrity(lake: Lake) -> None:
    """Raise unless every fact row matches exactly one row in each dimension."""
    id_columns = [dimension.id for dimension in DIMENSIONS]
    fact_keys = (
        lake.read(FACTS)
        .unpivot([], id_columns, "dimension", "id")
        .withColumn("is_fact", lit(True))
    )
    dimension_keys = [
        lake.read(dim.table).unpivot([], [dim.id], "dimension", "id")
        for dim in DIMENSIONS
    ]
    violations = (
        union_all([fact_keys, *dimension_keys])
        .groupBy("dimension", "id")
        .agg(count_if(col("is_fact").isNull()).alias("members"))
        .filter("members != 1")
    )
    for row in violations.take(1):
        raise RuntimeError(
            f"{row.dimension} {row.id} has {row.members} rows in its dimension"
        )


def read_facts_with_dimensions(lake: Lake) -> DataFrame:
    """Return the fact table joined to its dimensions."""
    facts, columns = lake.read(FACTS), []
    for dimension in DIMENSIONS:
        facts = facts.join(lake.read(dimension.table), dimension.id)
        columns += dimension.table.columns
    denormalized = facts.select("load_no", "serial_number", *columns, *_MEASURES)
    return denormalized.drop("type_first_load", "date_first_load")


def _insert_dimension_members(
    lake: Lake, dimension: Dimension, sales: DataFrame, load_no: int
) -> DataFrame:
    """Insert new members with sequential IDs and return a lookup of all members in `sales`."""
    natural_key = dimension.values
    existing = lake.read(dimension.table).drop(dimension.first_load)
    members = scratch.materialize(
        null_safe_join(
            sales.select(*natural_key).distinct(), existing, natural_key, "left"
        )
    )
    (max_id,) = existing.agg(coalesce(F.max(dimension.id), lit(0))).first()
    is_new = col(dimension.id).isNull()
    new_members = with_offsets(
        members.filter(is_new), xxhash64(*natural_key), natural_key, lit(1)
    )
    members_with_ids = scratch.materialize_with_metrics(
        new_members.withColumn(dimension.id, col("offset") + max_id + 1)
        .drop("offset")
        .unionByName(members.filter(~is_new))
    )
    inserts = members_with_ids.rows.filter(col(dimension.id) > max_id)
    lake.append(dimension.table, inserts.withColumn(dimension.first_load, lit(load_no)))
    return members_with_ids.lookup
