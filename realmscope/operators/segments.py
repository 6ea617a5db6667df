"""Find the minimal combinations of factors for which an outcome has high lift.

A segment fixes some factors to non-null values and is represented as a struct with null for the
rest. Segments form a lattice in which dropping a condition gives a wider (ancestor) segment. Only
distinct value combinations are expanded into the lattice, never individual rows, and only segments
with enough support for an outcome are evaluated further.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from realmscope.sources.storage import materialize


def _expand_to_ancestor_segments(df: DataFrame, factors: list[str]) -> DataFrame:
    """Explode each row into one ``wider`` segment per non-empty subset of its conditions.

    A null factor is not a condition, so a row with nulls is never counted twice in a segment.
    """
    segment = F.col("segment")
    non_null_mask = sum(
        segment[name].isNotNull().cast("int") * 2**bit
        for bit, name in enumerate(factors)
    )
    subset_masks = F.sequence(F.lit(1), F.lit(2 ** len(factors) - 1))
    conditions = [
        F.when(F.getbit("chosen", F.lit(bit)) == 1, segment[name]).alias(name)
        for bit, name in enumerate(factors)
    ]
    return (
        df.withColumn("chosen", F.explode(subset_masks))
        .filter(F.col("chosen").bitwiseAND(non_null_mask) == F.col("chosen"))
        .select(*df.columns, F.struct(*conditions).alias("wider"))
    )


def _meets_ratio(min_ratio: float, numerator: Column, denominator: Column) -> Column:
    """Whether two whole numbers reach a ratio, without the rounding of a division."""
    threshold = Fraction(str(min_ratio))
    return numerator * threshold.denominator >= denominator * threshold.numerator


def find_high_lift_segments(
    counts: DataFrame,
    factors: list[str],
    min_lift: float,
    min_cases: int,
    min_share: float,
) -> DataFrame:
    """Find the segments that have high lift for an outcome while none of their ancestors do.

    ``counts`` has the ``factors``, an ``outcome`` that is null for baseline rows, and their
    ``count``. A segment qualifies if it has at least ``min_cases`` of an outcome, ``min_share`` of
    all that outcome's cases, and ``min_lift`` times the overall rate. Returns the ``outcome``, the
    factors, and the segment's ``size``, ``cases`` and ``lift``.
    """
    sum_count = F.sum("count")
    outcome = F.col("outcome")
    cases, size, all_cases = (
        F.col(n).cast("decimal(19)") for n in ("cases", "size", "all_cases")
    )
    cells = counts.groupBy(outcome, F.struct(*factors).alias("segment")).agg(
        sum_count.alias("count")
    )
    cells = materialize(cells)
    total_count = F.lit(cells.agg(sum_count).first()[0] or 0)
    outcome_cells = cells.filter(outcome.isNotNull())

    # At most 1 / min_share of the segments that fix the same factors can pass this filter.
    frequent = materialize(
        _expand_to_ancestor_segments(outcome_cells, factors)
        .groupBy(outcome, "wider")
        .agg(sum_count.alias("cases"))
        .filter(cases >= min_cases)
        .join(
            outcome_cells.groupBy(outcome).agg(sum_count.alias("all_cases")), "outcome"
        )
        .filter(_meets_ratio(min_share, cases, all_cases))
    )
    high_lift = materialize(
        _expand_to_ancestor_segments(
            cells.groupBy("segment").agg(sum_count.alias("count")), factors
        )
        .join(frequent, "wider", "left_semi")
        .groupBy("wider")
        .agg(sum_count.alias("size"))
        .join(frequent, "wider")
        .filter(_meets_ratio(min_lift, cases * total_count, size * all_cases))
    )
    candidates = high_lift.withColumnRenamed("wider", "segment")
    redundant = (
        _expand_to_ancestor_segments(candidates, factors)
        .filter(F.col("wider") != F.col("segment"))
        .join(high_lift, ["outcome", "wider"], "left_semi")
    )
    lift = F.col("cases") / F.col("size") / (F.col("all_cases") / total_count)
    return candidates.join(redundant, ["outcome", "segment"], "left_anti").select(
        outcome, "segment.*", "size", "cases", lift.alias("lift")
    )
