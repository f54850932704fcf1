"""Value each sale from nearby recent comparable sales, using an exact k-nearest-neighbour join.

To avoid comparing each sale with its whole market, nearby days with similar candidate counts are
grouped into a period, and each period's candidates are partitioned into spatial tiles. This keeps a
reasonable fraction of each tile eligible for every query, even after a one-day spike in sales.

Each query searches its own (home) tile first. The distance to its k-th neighbour there is an upper
bound on the search radius, so it then probes only the other tiles within that radius that contain
sales in its lookback window. Most queries need no further probes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    flatten,
    floor,
    get,
    least,
    length,
    lit,
    log,
    pmod,
    row_number,
    sequence,
    sort_array,
    unix_date,
    when,
    xxhash64,
)

from deedlake import scratch
from deedlake.functions import geo
from deedlake.layers.silver import market_sales
from deedlake.operators import tiles
from deedlake.operators.kernels import nearest_in_tiles
from deedlake.operators.rows import union_all
from deedlake.properties.locations import with_coordinates

NUM_COMPARABLES = 5
MAX_AGE_DAYS = 365
# Queries with too few neighbours in their home tile use an unbounded radius if that costs at most
# this many tile probes per sale. Otherwise their search is widened iteratively.
VISITS_PER_SALE = 1.0
# A tile with more probes than this is salted across several tasks.
VISITS_PER_SHARE = 20_000

_SALE_COLUMNS = [
    "serial_number",
    "town",
    "property_type",
    "date_recorded",
    "sale_amount",
    "location",
]
# Sales with the same market, coordinates and day have the same comparables, so they share a query.
_SEARCH_KEYS = ["market", "lon", "lat", "day"]
_SEARCH_RESULT_SCHEMA = (
    "tile string, market string, lon double, lat double, day int, "
    "nearest array<struct<steps double, age bigint, price double, chord double>>"
)
_SALES_PER_CALL = 10_000
# Within a period, daily candidate counts differ by at most this factor, or all fit in one tile.
_SUPPLY_RATIO = 4
_MAX_SEARCH_RADIUS_KM = 21_000.0


def nearest_comparables(
    silver: DataFrame, k: int = NUM_COMPARABLES, max_age_days: int = MAX_AGE_DAYS
) -> DataFrame:
    """Return the count, median price and maximum distance of each geocoded market sale's comparables.

    Comparables are the `k` nearest sales of the same town and property type in the preceding
    `max_age_days`. Distance ties are broken by most recent date, then by lowest price.
    """
    market_key = concat_ws(
        ":", length("town"), length("property_type"), "town", "property_type"
    )
    sales = scratch.materialize_with_metrics(
        with_coordinates(
            market_sales(silver).filter("property_type != ''").select(*_SALE_COLUMNS)
        )
        .filter(col("lon").isNotNull())
        .distinct()
        .withColumns({"market": market_key, "day": unix_date("date_recorded")})
    )
    index = _Index.build(sales, k, max_age_days)
    neighbours = index.search(index.searches_at_home())
    if index.tiling.levels:
        home_results = scratch.materialize(neighbours.withColumnRenamed("tile", "home"))
        probes = index.visits(_with_search_radius(home_results, index)).filter(
            "tile != home"
        )
        neighbours = index.best_of(union_all([home_results, index.search(probes)]))

    count = coalesce(array_size("nearest"), lit(0))
    prices = sort_array("nearest.price")
    middle_prices = [
        get(prices, ((count + offset) / 2).cast("int")) for offset in (-1, 0)
    ]
    return sales.rows.join(neighbours, _SEARCH_KEYS, "left").select(
        *_SALE_COLUMNS,
        count.alias("comparable_count"),
        (sum(middle_prices) / 2).cast("decimal(13,3)").alias("comparable_median"),
        geo.chord_to_arc_km(array_max("nearest.chord")).alias("farthest_km"),
    )


@dataclass(frozen=True)
class _Index:
    """Spatial index of candidate sales, with the day-to-period mapping and each period's tiles."""

    sales: scratch.MaterializedTable
    days: scratch.MaterializedTable
    tiling: tiles.Tiling
    k: int
    max_age_days: int

    @classmethod
    def build(
        cls, sales: scratch.MaterializedTable, k: int, max_age_days: int
    ) -> _Index:
        """Index the `k` cheapest sales per market, point and day, since no others can be selected.

        This bounds the tile size even when millions of sales share one point.
        """
        price_rank = row_number().over(
            Window.partitionBy(*_SEARCH_KEYS).orderBy("price")
        )
        candidates = scratch.materialize_with_metrics(
            sales.rows.select(
                *_SEARCH_KEYS, col("sale_amount").cast("double").alias("price")
            )
            .withColumn("place", price_rank)
            .filter(col("place") <= k)
        )
        days = scratch.materialize_with_metrics(
            _days(candidates.rows, max_age_days), crowd=F.max("crowd")
        )
        tiling = tiles.Tiling.fit(_replicate_sales_to_periods(candidates, days))
        return cls(candidates, days, tiling, k, max_age_days)

    def searches_at_home(self) -> DataFrame:
        """Return the queries with at least one candidate, each assigned to its home `tile`."""
        queries = self.sales.rows.filter("place = 1").join(
            self.periods(), ["market", "day"]
        )
        return self.tiling.locate(
            queries.select(*_SEARCH_KEYS, col("period").alias("tile"))
        )

    def periods(self) -> DataFrame:
        return self.days.lookup_of("market", "day", "period", "supply").filter(
            "supply > 0"
        )

    def visits(self, queries: DataFrame, search_width: int | None = None) -> DataFrame:
        """Return one probe per query and eligible `tile` within its `radius`.

        If `search_width` is set, probe the nearest tiles instead.
        """
        day_range = col("day") - self.max_age_days, col("day") - 1
        period_queries = queries.withColumn("tile", col("period"))
        if search_width:
            return self.tiling.nearest(period_queries, search_width, day_range)
        return self.tiling.around(period_queries, col("radius"), day_range)

    def search(self, probes: DataFrame) -> DataFrame:
        """Find the `nearest` sales in each probe's tile, batching many tiles per Python UDF call."""
        k, max_age_days = self.k, self.max_age_days
        parallelism = probes.sparkSession.sparkContext.defaultParallelism
        num_buckets = max(4 * parallelism, self.sales.count // _SALES_PER_CALL)
        sales = self.tiling.locate(_replicate_sales_to_periods(self.sales, self.days))
        probes = probes.select("tile", *_SEARCH_KEYS)
        sales = sales.drop("market")
        bucket = pmod(xxhash64("tile"), num_buckets)
        if (self.days.metrics["crowd"] or 0) > VISITS_PER_SHARE:
            probes, sales = _salt_tiles(probes, sales, num_buckets)
            bucket = (bucket + col("share")) % num_buckets
        return (
            union_all([probes, sales])
            .withColumns(geo.to_cartesian_km(col("lon"), col("lat")))
            .groupBy(bucket)
            .applyInArrow(
                lambda table: nearest_in_tiles(table, k, max_age_days),
                _SEARCH_RESULT_SCHEMA,
            )
        )

    def best_of(self, tile_results: DataFrame) -> DataFrame:
        """Merge the per-tile results into each query's top `k` neighbours.

        Only the `k` results with the best first neighbour can contribute, so the rest are pruned.
        """
        tile_rank = row_number().over(
            Window.partitionBy(*_SEARCH_KEYS).orderBy(get("nearest", 0))
        )
        top_k = F.slice(sort_array(flatten(collect_list("nearest"))), 1, self.k)
        return (
            tile_results.filter(array_size("nearest") > 0)
            .select(*_SEARCH_KEYS, "nearest", tile_rank.alias("place"))
            .filter(col("place") <= self.k)
            .groupBy(*_SEARCH_KEYS)
            .agg(top_k.alias("nearest"))
        )


def _with_search_radius(home_results: DataFrame, index: _Index) -> DataFrame:
    """Return queries in multi-tile periods with a `radius` guaranteed to cover their comparables."""
    columns = [*_SEARCH_KEYS, "period", "home"]
    radius = geo.chord_to_arc_km(array_max("nearest.chord")).alias("radius")
    multi_tile_queries = home_results.join(index.periods(), ["market", "day"]).filter(
        "home != period"
    )
    has_k_neighbours = array_size("nearest") == index.k
    bounded = [multi_tile_queries.filter(has_k_neighbours).select(*columns, radius)]

    is_complete = array_size("nearest").eqNullSafe(least(col("supply"), lit(index.k)))
    pending = multi_tile_queries.filter(~has_k_neighbours)
    search_width = 1
    while True:
        pending = scratch.materialize_with_metrics(
            pending, cost=F.sum(when(~is_complete, col("supply")))
        )
        bounded.append(pending.rows.filter(is_complete).select(*columns, radius))
        incomplete = pending.rows.filter(~is_complete).drop("nearest")
        full_scan_probes = (pending.metrics["cost"] or 0) / tiles.POINTS_PER_TILE
        if full_scan_probes <= VISITS_PER_SALE * index.sales.count:
            unbounded = incomplete.select(
                *columns, lit(_MAX_SEARCH_RADIUS_KM).alias("radius")
            )
            return union_all([*bounded, unbounded])
        tile_results = index.search(index.visits(incomplete, search_width))
        pending = incomplete.join(index.best_of(tile_results), _SEARCH_KEYS, "left")
        search_width *= 2


def _days(sales: DataFrame, max_age_days: int) -> DataFrame:
    """Compute the candidate count (`supply`) and `period` for each market and day.

    `crowd` is the number of sales in that period, and `pools` lists the periods for which the day's
    own sales are candidates. A market has at most one row per calendar day.
    """
    day_window = Window.partitionBy("market").orderBy("day")
    candidate_count = F.sum("count").over(day_window.rangeBetween(-max_age_days, -1))
    size_tier = floor(
        log(float(_SUPPLY_RATIO), ceil(col("supply") / tiles.POINTS_PER_TILE))
    )
    period = concat_ws("/", "market", floor(col("day") / max_age_days), size_tier)
    return (
        sales.groupBy("market", "day")
        .count()
        .withColumn("supply", candidate_count)
        .withColumn("period", when(col("supply") > 0, period))
        .withColumn(
            "pools",
            collect_set("period").over(day_window.rangeBetween(1, max_age_days)),
        )
        .withColumn(
            "crowd", F.sum("count").over(Window.partitionBy("market", "period"))
        )
    )


def _replicate_sales_to_periods(
    sales: scratch.MaterializedTable, days: scratch.MaterializedTable
) -> DataFrame:
    """Replicate each sale to every period it is a candidate for, with that period as its `tile`."""
    sales_with_periods = sales.rows.join(
        days.lookup_of("market", "day", "pools"), ["market", "day"]
    )
    return sales_with_periods.select(
        explode("pools").alias("tile"), *_SEARCH_KEYS, "price"
    )


def _salt_tiles(
    probes: DataFrame, sales: DataFrame, max_salts: int
) -> tuple[DataFrame, DataFrame]:
    """Assign each probe one salt (`share`) and replicate each tile's sales across all its salts."""
    salt_counts = scratch.lookup(
        probes.groupBy("tile").agg(
            least(ceil(F.count("*") / VISITS_PER_SHARE), lit(max_salts)).alias("share")
        )
    )
    probe_salt = pmod(xxhash64(*_SEARCH_KEYS), "share")
    all_salts = explode(sequence(lit(0), col("share") - 1))
    return (
        probes.join(salt_counts, "tile").withColumn("share", probe_salt),
        sales.join(salt_counts, "tile").withColumn("share", all_salts),
    )
