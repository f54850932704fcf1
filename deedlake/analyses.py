"""Registry of the reports and analyses that run on a lake's stored tables, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from deedlake.layers import gold, reports
from deedlake.market import assessments, distributions, indexes, rankings, sketches
from deedlake.models.non_market_risk import score_sales
from deedlake.models.property_type import impute_types
from deedlake.models.remark_themes import discover_themes
from deedlake.models.sale_price import estimate_prices
from deedlake.models.sales_forecast import forecast_monthly_sales
from deedlake.models.town_segments import segment_towns
from deedlake.operators.rows import union_all
from deedlake.plans import setup
from deedlake.properties import comparables, locations, resales
from deedlake.quality import checks, drift, keys, profiles, reliability, spelling
from deedlake.schemas import BRONZE, MARKET_SUMMARY, SILVER, TOWN_YEARLY_STATS, Table
from deedlake.sources.lake import Lake

Analysis = Callable[[Lake], DataFrame]


def _bind_tables(transform: Callable[..., DataFrame], *tables: Table) -> Analysis:
    """Bind a DataFrame transformation to its input tables."""
    return lambda lake: transform(
        *(lake.read(lake.silver if t == SILVER else t) for t in tables)
    )


def _find_key_violations(lake: Lake) -> DataFrame:
    return union_all(
        keys.find_key_violations(lake.read(t), t) for t in lake.core_tables if t.key
    )


def _build_resale_index(silver: DataFrame) -> DataFrame:
    return indexes.repeat_sales_index(resales.repeat_sale_pairs(silver))


ANALYSES: dict[str, Analysis] = {
    # Lake health
    "table_counts": lambda lake: setup.table_counts(lake, lake.core_tables),
    "key_violations": _find_key_violations,
    "layer_reconciliation": _bind_tables(checks.reconcile, BRONZE, TOWN_YEARLY_STATS),
    "bronze_load_check": _bind_tables(reports.load_check, BRONZE),
    "silver_counts": _bind_tables(reports.silver_counts, SILVER),
    # Data quality
    "bronze_column_profile": _bind_tables(profiles.column_profile, BRONZE),
    "town_quality_scorecard": _bind_tables(checks.town_scorecard, BRONZE),
    "repeat_filing_impact": _bind_tables(reliability.repeat_filing_impact, BRONZE),
    "filing_completeness": _bind_tables(reliability.filing_completeness, BRONZE),
    "quality_summary": _bind_tables(reports.quality_summary, SILVER),
    "quality_distribution": _bind_tables(reports.quality_distribution, SILVER),
    "invalid_reasons": _bind_tables(reports.invalid_reasons, SILVER),
    "cross_field_checks": _bind_tables(checks.cross_field_conflicts, SILVER),
    "annual_release_drift": _bind_tables(drift.release_drift, SILVER),
    "town_spelling_variants": _bind_tables(spelling.town_variants, SILVER),
    # Market analyses
    "market_summary": _bind_tables(gold.typed_metrics, MARKET_SUMMARY),
    "top_towns_by_sales": _bind_tables(reports.top_towns_by_sales, SILVER),
    "top_towns_by_price": _bind_tables(reports.top_towns_by_price, TOWN_YEARLY_STATS),
    "town_growth_ranking": _bind_tables(rankings.growth_ranking, TOWN_YEARLY_STATS),
    "property_type_distribution": _bind_tables(
        reports.property_type_distribution, SILVER
    ),
    "trends_calendar_growth": _bind_tables(indexes.calendar_trends, SILVER),
    "index_base_prices": _bind_tables(gold.base_prices, SILVER),
    "price_index_calendar": _bind_tables(indexes.calendar_index, SILVER),
    "town_price_index": _bind_tables(indexes.town_index, SILVER),
    "repeat_sales_index": _bind_tables(_build_resale_index, SILVER),
    "mix_adjusted_index": _bind_tables(indexes.mix_adjusted_index, SILVER),
    "rolling_town_median": _bind_tables(distributions.rolling_town_median, SILVER),
    "market_cube": _bind_tables(distributions.market_cube, SILVER),
    "seasonal_pattern": _bind_tables(distributions.seasonal_pattern, SILVER),
    "price_outliers": _bind_tables(distributions.price_outliers, SILVER),
    "non_use_code_discounts": _bind_tables(
        distributions.non_use_code_discounts, SILVER, TOWN_YEARLY_STATS
    ),
    "assessment_ratio_study": _bind_tables(assessments.ratio_study, SILVER),
    "revaluation_years": _bind_tables(assessments.revaluation_years, SILVER),
    "assessment_by_price_band": _bind_tables(assessments.ratio_by_price_band, SILVER),
    "trimmed_sales_ratio": _bind_tables(assessments.trimmed_sales_ratio, SILVER),
    "approx_price_quantiles": _bind_tables(sketches.price_quantiles, SILVER),
    "approx_distinct_properties": _bind_tables(sketches.distinct_properties, SILVER),
    # Property-level analyses
    "repeat_sale_pairs": _bind_tables(resales.repeat_sale_pairs, SILVER),
    "resale_survival": _bind_tables(resales.resale_survival, SILVER),
    "double_filed_sales": _bind_tables(resales.double_filed_sales, SILVER),
    "package_sales": _bind_tables(resales.package_sales, SILVER),
    "misplaced_locations": _bind_tables(locations.misplaced_locations, SILVER),
    "property_identity_groups": _bind_tables(locations.identity_groups, SILVER),
    "nearest_comparable_sales": _bind_tables(comparables.nearest_comparables, SILVER),
    # Models
    "sale_price_model": _bind_tables(
        lambda silver: estimate_prices(silver).rows, SILVER
    ),
    "non_arms_length_model": _bind_tables(
        lambda silver: score_sales(silver).rows, SILVER
    ),
    "property_type_imputation": _bind_tables(
        lambda silver: impute_types(silver).rows, SILVER
    ),
    "town_market_segments": _bind_tables(segment_towns, SILVER),
    "monthly_sales_forecast": _bind_tables(forecast_monthly_sales, SILVER),
    "remark_themes": _bind_tables(discover_themes, SILVER),
}
