"""Control totals, quantiles and outlier detection for ledger entries with unvalidated string amounts.

Each entry has an account code (``coa``), an amount in the reporting currency (``amt_rpt``) and an
amount in the account's original currency (``amt_org``).
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    isnull,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    ln,
    signum,
    try_divide,
)

from tablegate.frames import with_column_evaluated_once
from tablegate.functions.values import AMOUNT_TYPE, parse_amount, sum_amounts
from tablegate.joins import Lookup

# KLL sketch size (k). This value keeps the rank error below 0.1%.
SKETCH_SIZE = 4096
# Relative width of the histogram bins used to approximate the median ratio.
RATE_RESOLUTION = 0.001

_CENTS_PER_UNIT = 10**AMOUNT_TYPE.scale


def control_totals(entries: DataFrame) -> DataFrame:
    """Return each account's entry count, plus the exact total and null or invalid count of each amount column."""
    parsed = entries.select(
        "coa",
        parse_amount(col("amt_rpt")).alias("rpt"),
        parse_amount(col("amt_org")).alias("org"),
    )
    agg_exprs = [
        agg_expr
        for amount_column in ("rpt", "org")
        for agg_expr in (
            sum_amounts(col(amount_column)).alias(f"{amount_column}_total"),
            count_if(isnull(amount_column)).alias(f"{amount_column}_bad"),
        )
    ]
    return parsed.groupBy("coa").agg(count("*").alias("entries"), *agg_exprs)


def amount_quantiles(entries: DataFrame, quantiles: Mapping[str, float]) -> DataFrame:
    """Return the count (``amounts``) and named approximate quantiles of each account's valid reporting amounts.

    The sketches store integer cents, so every estimate is an actual amount from the account. Doubles
    would lose that guarantee beyond 15 digits.
    """
    cents = (parse_amount(col("amt_rpt")) * _CENTS_PER_UNIT).cast("bigint")
    sketches = (
        with_column_evaluated_once(entries, "cents", cents)
        .dropna(subset=["coa", "cents"])
        .groupBy("coa")
        .agg(
            count("*").alias("amounts"),
            kll_sketch_agg_bigint("cents", SKETCH_SIZE).alias("sketch"),
        )
    )

    def estimate_quantile(probability: float) -> Column:
        return (
            kll_sketch_get_quantile_bigint("sketch", lit(probability)).cast(
                "decimal(20,0)"
            )
            / _CENTS_PER_UNIT
        ).cast(AMOUNT_TYPE)

    return sketches.select(
        "coa",
        "amounts",
        *(
            estimate_quantile(probability).alias(name)
            for name, probability in quantiles.items()
        ),
    )


def conversion_ratios(entries: DataFrame) -> DataFrame:
    """Keep entries with an account and two valid, non-zero amounts, and add their reporting-to-original ``ratio``."""
    reporting, original = (
        parse_amount(col(name)).cast("double") for name in ("amt_rpt", "amt_org")
    )
    ratios = with_column_evaluated_once(
        entries, "ratio", try_divide(reporting, original)
    )
    return ratios.where("coa IS NOT NULL AND ratio <> 0")


def estimate_conversion_rates(ratios: DataFrame, min_entries: int) -> DataFrame:
    """Return the approximate median ratio as ``rate`` for each account with at least ``min_entries`` entries.

    Uses a log-scale histogram, so the number of bins per account is bounded regardless of entry
    count. Unlike a sketch, the result does not depend on partitioning.
    """
    ratio = col("ratio")
    bin_index = floor(ln(F.abs(ratio)) / math.log1p(RATE_RESOLUTION))
    bins = ratios.groupBy("coa", signum(ratio), bin_index).agg(
        F.min(ratio).alias("rate"), count("*").alias("size")
    )
    account_window = Window.partitionBy("coa")
    return (
        bins.withColumns(
            {
                "total": F.sum("size").over(account_window),
                "upto": F.sum("size").over(account_window.orderBy("rate")),
            }
        )
        .where(col("total") >= min_entries)
        .where("2 * upto >= total AND 2 * (upto - size) < total")
        .select("coa", "rate")
    )


def flag_suspect_amounts(
    entries: DataFrame, min_entries: int = 10, tolerance: float = 0.5
) -> DataFrame:
    """Add each account's estimated ``rate`` and set ``is_suspect`` where a ratio's relative deviation exceeds ``tolerance``."""
    ratios = conversion_ratios(entries)
    is_suspect = F.abs(col("ratio") - col("rate")) > F.abs("rate") * tolerance
    rates = Lookup.stored(estimate_conversion_rates(ratios, min_entries))
    return rates.join(ratios, "coa").withColumn("is_suspect", is_suspect)
