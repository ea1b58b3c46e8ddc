"""Reports on the raw tables, including their duplicates, negative amounts and null groups.

Join keys are not normalized, and duplicate lookup keys fan out the matching claims. Grouped reports
preserve these semantics cheaply by pre-aggregating claims per key before the join. This also avoids
skew, because even a high-volume provider contributes only one row to the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.functions.numbers import (
    money_mean,
    money_sum,
    percent,
    round_half_up,
    sum_or_zero,
)
from claimwright.functions.parsing import iso_date, iso_month
from claimwright.functions.rules import first_match
from claimwright.operators.execution import with_accurate_size_stats
from claimwright.operators.joins import enrich
from claimwright.operators.profiling import null_count
from claimwright.operators.quantiles import approximate_quantile, exact_quantile
from claimwright.operators.ranking import top_k
from claimwright.operators.shaping import (
    alias_columns,
    create_local_df,
    union_with_label,
    with_copies,
)
from claimwright.sources.tables import ClaimTables

OVERPRICING_FACTOR = 1.5
PROVIDER_DETAIL_COLUMNS = ("doctor_name", "specialty", "location")
# Risk level for each cause of denial risk in the raw data.
RISK_LEVELS = {
    "Missing Bill": "High",
    "Overpriced": "High",
    "Missing Identity": "Medium",
    "Normal": "Low",
}
# Distinct counts are exact up to 2**HLL_SKETCH_BITS, with a standard error of 0.8% above that.
HLL_SKETCH_BITS = 14


def _billed_amount() -> Column:
    return F.col("billed_amount")


def _billing_ratio() -> Column:
    return F.try_divide("billed_amount", "expected_cost")


def _is_overpriced(factor: float = OVERPRICING_FACTOR) -> Column:
    return _billed_amount() > factor * F.col("expected_cost")


def _select_prices(costs: DataFrame) -> DataFrame:
    return costs.select("procedure_code", "expected_cost")


def _count_distinct_prices(costs: DataFrame) -> DataFrame:
    return with_copies(costs, "procedure_code", "expected_cost")


def _join_claim_totals(
    claims: DataFrame,
    lookup: DataFrame,
    key: str,
    lookup_columns: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Aggregate claims by key and join to distinct lookup rows, counting duplicates in `copies`."""
    totals = claims.groupBy(key).agg(
        *alias_columns(
            rows=F.count("*"),
            claims=F.count("claim_id"),
            amounts=F.count(_billed_amount()),
            billed=money_sum(_billed_amount()),
        )
    )
    return totals.join(with_copies(lookup, key, *lookup_columns), key, how).fillna(
        {"copies": 1}
    )


def _total(count: Column) -> Column:
    return F.sum(count * F.col("copies"))


def _total_billed() -> Column:
    return money_sum(F.col("billed") * F.col("copies"))


def _mean_billed() -> Column:
    return F.try_divide(_total_billed(), _total(F.col("amounts")))


def _summarise_totals(
    totals: DataFrame, by: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Aggregate `_join_claim_totals` output into claim counts, mean amounts and `extra_aggs`."""
    return totals.groupBy(*by).agg(
        *alias_columns(
            total_claims=_total(F.col("claims")),
            avg_billed=round_half_up(_mean_billed(), 2),
        ),
        *alias_columns(**extra_aggs),
    )


def build_volume_summary(claims: DataFrame) -> DataFrame:
    parsed_date = iso_date(F.col("claim_date"))
    return claims.withColumn("day", parsed_date).agg(
        *alias_columns(
            total_claims=F.count("*"),
            unique_patients=F.count_distinct("patient_id"),
            unique_providers=F.count_distinct("provider_id"),
            date_from=F.min("day"),
            date_to=F.max("day"),
        )
    )


def build_kpi_summary(claims: DataFrame) -> DataFrame:
    row_count = F.count("*")
    return claims.agg(
        *alias_columns(
            total_claims=row_count,
            unique_patients=F.count_distinct("patient_id"),
            unique_providers=F.count_distinct("provider_id"),
            total_billed=round_half_up(money_sum(_billed_amount())),
            avg_billed_per_claim=round_half_up(money_mean(_billed_amount())),
            missing_billed_count=null_count("billed_amount"),
            missing_billed_pct=percent(null_count("billed_amount"), row_count, 1),
            data_completeness_pct=percent(F.count(_billed_amount()), row_count, 1),
        )
    )


def claims_per_provider(claims: DataFrame, providers: DataFrame) -> DataFrame:
    totals = _join_claim_totals(
        claims, providers, "provider_id", PROVIDER_DETAIL_COLUMNS
    )
    by = ["provider_id", *PROVIDER_DETAIL_COLUMNS]
    return _summarise_totals(totals, by, total_billed=round_half_up(_total_billed(), 2))


def claims_per_diagnosis(claims: DataFrame, diagnoses: DataFrame) -> DataFrame:
    totals = _join_claim_totals(
        claims, diagnoses, "diagnosis_code", ["category", "severity"]
    )
    return _summarise_totals(totals, ["diagnosis_code", "category", "severity"])


def claims_by_specialty(claims: DataFrame, providers: DataFrame) -> DataFrame:
    return _summarise_totals(
        _join_claim_totals(claims, providers, "provider_id", ["specialty"]),
        ["specialty"],
        total_billed=round_half_up(_total_billed(), 2),
        missing_amount_count=_total(F.col("rows") - F.col("amounts")),
    )


def claims_by_region(claims: DataFrame, costs: DataFrame) -> DataFrame:
    expected_cost = F.col("expected_cost")
    row_count = F.col("rows")
    mean_expected = F.try_divide(
        money_sum(expected_cost * row_count * F.col("copies")),
        _total(F.when(expected_cost.isNotNull(), row_count)),
    )
    return _summarise_totals(
        _join_claim_totals(
            claims, costs, "procedure_code", ["region", "expected_cost"]
        ),
        ["region"],
        avg_expected=round_half_up(mean_expected, 2),
        total_billed=round_half_up(_total_billed(), 2),
        gap_pct=percent(_mean_billed() - mean_expected, mean_expected, 1),
    )


def claims_by_category(claims: DataFrame, diagnoses: DataFrame) -> DataFrame:
    group_columns = ["category", "severity"]
    categorised_df = diagnoses.where(F.col("category").isNotNull())
    totals = _join_claim_totals(
        claims, categorised_df, "diagnosis_code", group_columns, "inner"
    )
    return _summarise_totals(totals, group_columns)


def claims_by_severity(claims: DataFrame, diagnoses: DataFrame) -> DataFrame:
    totals = _join_claim_totals(
        claims, diagnoses, "diagnosis_code", ["severity"], "inner"
    )
    return _summarise_totals(totals, ["severity"])


def monthly_trend(claims: DataFrame) -> DataFrame:
    """Aggregate claim counts, missing amounts and total billed by month. Supports streaming."""
    return (
        claims.groupBy(iso_month(F.col("claim_date")).alias("claim_month"))
        .agg(
            *alias_columns(
                total_claims=F.count("claim_id"),
                missing_amount_count=null_count("billed_amount"),
                total_billed=round_half_up(money_sum(_billed_amount())),
            )
        )
        .where(F.col("claim_month").isNotNull())
    )


def monthly_reach_estimates(claims: DataFrame) -> DataFrame:
    """Estimate distinct patients and providers per month and overall with mergeable theta sketches.

    A sketch depends only on the set of ids, so duplicates and row order do not affect it.
    """
    id_columns = {"approx_patients": "patient_id", "approx_providers": "provider_id"}
    month = F.coalesce(iso_month(F.col("claim_date")), F.lit("undated"))
    # Sketches ignore empty strings, so prefix each id to ensure empty ones are counted.
    sketches = {
        name: F.theta_sketch_agg(F.concat(F.lit("#"), column), HLL_SKETCH_BITS)
        for name, column in id_columns.items()
    }
    estimates = {
        name: F.theta_sketch_estimate(F.theta_union_agg(name, HLL_SKETCH_BITS))
        for name in id_columns
    }
    zero_total_df = create_local_df(
        claims.sparkSession, [("all", 0)], "period string, rows bigint"
    )
    return (
        claims.groupBy(month.alias("month"))
        .agg(*alias_columns(rows=F.count("*"), **sketches))
        .withColumn("period", F.explode(F.array("month", F.lit("all"))))
        .unionByName(zero_total_df, allowMissingColumns=True)
        .groupBy("period")
        .agg(*alias_columns(row_count=F.sum("rows"), **estimates))
    )


def overpricing_by_specialty(
    claims: DataFrame, costs: DataFrame, providers: DataFrame
) -> DataFrame:
    prices = _count_distinct_prices(costs).where(F.col("expected_cost") > 0)
    provider_totals = (
        enrich(claims, prices, "procedure_code", how="inner")
        .groupBy("provider_id")
        .agg(
            *alias_columns(
                claims=_total(F.col("claim_id").isNotNull().cast("int")),
                amounts=_total(_billed_amount().isNotNull().cast("int")),
                ratios=_total(_billing_ratio()),
                overpriced=_total(F.when(_is_overpriced(), 1).otherwise(0)),
            )
        )
    )
    total_claims = _total(F.col("claims"))
    overpriced_count = _total(F.col("overpriced"))
    mean_ratio = F.try_divide(_total(F.col("ratios")), _total(F.col("amounts")))
    return (
        provider_totals.join(
            with_copies(providers, "provider_id", "specialty"), "provider_id", "left"
        )
        .fillna({"copies": 1})
        .groupBy("specialty")
        .agg(
            *alias_columns(
                total_claims=total_claims,
                avg_billing_ratio=round_half_up(mean_ratio, 2),
                overpriced_count=overpriced_count,
                overpriced_pct=percent(overpriced_count, total_claims, 1),
            )
        )
    )


def raw_risk_distribution(claims: DataFrame, costs: DataFrame) -> DataFrame:
    causes = [
        (_billed_amount().isNull(), "Missing Bill"),
        (_is_overpriced(), "Overpriced"),
        (
            F.col("provider_id").isNull() | F.col("patient_id").isNull(),
            "Missing Identity",
        ),
    ]
    risk_level = first_match(
        (F.col("cause") == cause, level) for cause, level in RISK_LEVELS.items()
    )
    return (
        enrich(claims, _count_distinct_prices(costs), "procedure_code")
        .fillna({"copies": 1})
        .groupBy(first_match(causes, "Normal").alias("cause"))
        .agg(_total(F.col("claim_id").isNotNull().cast("int")).alias("total_claims"))
        .select(risk_level.alias("risk_level"), "cause", "total_claims")
    )


def missing_billed_claims(claims: DataFrame, costs: DataFrame) -> DataFrame:
    missing_billed_df = claims.where(_billed_amount().isNull()).select(
        "claim_id",
        "patient_id",
        "provider_id",
        "procedure_code",
        "diagnosis_code",
        "billed_amount",
    )
    priced_df = enrich(missing_billed_df, _select_prices(costs), "procedure_code")
    return priced_df.withColumn("is_billed_missing", F.lit(True))


def imputation_readiness(claims: DataFrame, costs: DataFrame) -> DataFrame:
    missing_billed_df = claims.where(_billed_amount().isNull())
    row_count = F.col("rows") * F.col("copies")
    missing_count = sum_or_zero(row_count)
    imputable_count = sum_or_zero(F.when(F.col("expected_cost").isNotNull(), row_count))
    return _join_claim_totals(
        missing_billed_df, costs, "procedure_code", ["expected_cost"]
    ).agg(
        *alias_columns(
            total_missing_billed=missing_count,
            can_impute_count=imputable_count,
            cannot_impute_count=missing_count - imputable_count,
            imputable_pct=percent(imputable_count, missing_count, 1),
        )
    )


def claims_with_provider(claims: DataFrame, providers: DataFrame) -> DataFrame:
    return enrich(
        claims, providers.select("provider_id", *PROVIDER_DETAIL_COLUMNS), "provider_id"
    ).select(
        "claim_id",
        "patient_id",
        "provider_id",
        *PROVIDER_DETAIL_COLUMNS,
        "billed_amount",
        "claim_date",
    )


def _add_pricing_flags(
    claims: DataFrame, prices: DataFrame, factor: float
) -> DataFrame:
    amounts_df = claims.select("claim_id", "procedure_code", "billed_amount")
    priced_df = enrich(
        amounts_df,
        prices.where(F.col("expected_cost") > 0),
        "procedure_code",
        how="inner",
    )
    flag = F.when(_is_overpriced(factor), "OVERPRICED").otherwise("NORMAL")
    return priced_df.withColumns(
        {"billing_ratio": round_half_up(_billing_ratio(), 2), "pricing_flag": flag}
    )


def price_check(
    claims: DataFrame, costs: DataFrame, factor: float = OVERPRICING_FACTOR
) -> DataFrame:
    return _add_pricing_flags(claims, _select_prices(costs), factor)


def get_top_overpriced(claims: DataFrame, costs: DataFrame, k: int = 25) -> DataFrame:
    """Return the `k` rows of `price_check` with the highest billing ratio.

    Duplicate price rows are exploded only after limiting to the top `k`.
    """
    tiebreakers = ["claim_id", "procedure_code", "billed_amount", "expected_cost"]
    sort_order = [
        F.desc_nulls_last("billing_ratio"),
        *map(F.asc_nulls_last, tiebreakers),
    ]
    flagged_df = _add_pricing_flags(
        claims, _count_distinct_prices(costs), OVERPRICING_FACTOR
    )
    duplicate_index = F.explode(F.sequence(F.lit(1), F.least("copies", F.lit(k))))
    top_df = (
        flagged_df.orderBy(*sort_order).limit(k).withColumn("copies", duplicate_index)
    )
    return top_k(top_df.drop("copies"), sort_order, k)


def top_providers(
    claims: DataFrame, volume_limit: int = 20, amount_limit: int = 15
) -> DataFrame:
    provider_stats = with_accurate_size_stats(
        claims.where(F.col("provider_id").isNotNull())
        .groupBy("provider_id")
        .agg(
            *alias_columns(
                total_claims=F.count("*"),
                avg_billed=round_half_up(money_mean(_billed_amount()), 2),
                min_billed=round_half_up(F.min(_billed_amount()), 2),
                max_billed=round_half_up(F.max(_billed_amount()), 2),
            )
        )
    )
    rankings = {
        "volume": top_k(
            provider_stats, [F.desc("total_claims"), "provider_id"], volume_limit
        ),
        "amount": top_k(
            provider_stats,
            [F.desc_nulls_last("avg_billed"), "provider_id"],
            amount_limit,
        ),
    }
    return union_with_label(rankings, "ranking")


def high_cost_claims(
    raw: ClaimTables, quantile: float = 0.9, exact: bool = True
) -> DataFrame:
    """Return claims billed at or above the given quantile, joined to all three lookup tables."""
    quantile_fn = exact_quantile if exact else approximate_quantile
    # Collect the threshold as a literal so the filter is pushed down to the Parquet scan.
    threshold_row = quantile_fn(raw.claims, "billed_amount", quantile).first()
    high_cost_df = raw.claims.where(
        _billed_amount() >= F.lit(threshold_row[0] if threshold_row else None)
    )
    providers = raw.providers.select("provider_id", "doctor_name", "specialty")
    diagnoses = raw.diagnoses.select(
        "diagnosis_code",
        *alias_columns(
            diagnosis_category=F.col("category"), diagnosis_severity=F.col("severity")
        ),
    )
    return (
        high_cost_df.transform(enrich, providers, "provider_id")
        .transform(enrich, diagnoses, "diagnosis_code")
        .transform(enrich, _select_prices(raw.procedure_costs), "procedure_code")
        .select(
            "claim_id",
            "patient_id",
            "doctor_name",
            "specialty",
            "diagnosis_code",
            "diagnosis_category",
            "diagnosis_severity",
            "procedure_code",
            "billed_amount",
            "expected_cost",
            round_half_up(_billing_ratio(), 2).alias("billing_ratio"),
            "claim_date",
        )
    )
