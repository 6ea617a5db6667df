"""Two-dimensional dominance counting without a pairwise join between queries and points.

A running total only counts along one sort order. To handle two, points are ranked by x, which
turns "smaller x" into "rank below n". A rank is below n when it has the lower digit at the first
position where the two differ. Each digit position therefore needs one sweep in y order, and the
total cost is a few sorts regardless of how many points each query dominates.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from realmscope.constants import EPOCH, MICROSECOND
from realmscope.operators.timelines import with_running

DIGIT_BITS = 3


def count_dominated_points(
    queries: DataFrame, points: DataFrame, on: list[str]
) -> DataFrame:
    """Add ``below`` to each distinct query: the count of same-key points with lower x and y.

    Both comparisons are strict, and ``x`` and ``y`` must not be null. Duplicate points count each
    time.
    """
    is_point = F.col("_is_point")
    rank = F.col("_number")
    digit = F.col("_digit")
    combined = queries.withColumn("_is_point", F.lit(False)).unionByName(
        points.select(*on, "x", "y", F.lit(True).alias("_is_point")),
        allowMissingColumns=True,
    )
    # In both sort orders, a query comes before any points that tie with it.
    point_flag = is_point.cast("long")
    ranked = with_running(
        combined, on, ["x", "_is_point"], {"_number": (F.sum, point_flag)}
    )
    index_cols = {
        "_number": rank - point_flag,
        "_corner": F.monotonically_increasing_id(),
    }
    ranked = ranked.withColumns(index_cols).checkpoint()

    [max_rank] = ranked.filter(~is_point).agg(F.max(rank)).first()
    shifts = range(0, (max_rank or 1).bit_length(), DIGIT_BITS)
    prefixes = F.posexplode(F.array(*(F.shiftright(rank, shift) for shift in shifts)))
    # Rows are exploded per digit position, so the other query columns are joined back at the end.
    # Queries with the lowest digit and points with the highest cannot contribute, so drop them.
    digits = (
        ranked.select(
            *on, "y", is_point, "_corner", prefixes.alias("_place", "_leading")
        )
        .withColumn("_digit", (F.col("_leading") % 2**DIGIT_BITS).cast("int"))
        .withColumn("_leading", F.shiftright("_leading", DIGIT_BITS))
        .filter(F.when(is_point, digit < 2**DIGIT_BITS - 1).otherwise(digit > 0))
    )
    lower_digit_aggs = {
        f"_lower_than_{value}": (F.sum, (is_point & (digit < value)).cast("long"))
        for value in range(1, 2**DIGIT_BITS)
    }
    counts = (
        with_running(
            digits, [*on, "_place", "_leading"], ["y", "_is_point"], lower_digit_aggs
        )
        .filter(~is_point)
        .groupBy("_corner")
        .agg(F.sum(F.get(F.array(F.lit(0), *lower_digit_aggs), digit)).alias("below"))
    )
    with_counts = ranked.filter(~is_point).join(counts, "_corner", "left")
    return with_counts.select(
        *queries.columns, F.coalesce("below", F.lit(0)).alias("below")
    )


def count_enclosed_spans(
    queries: DataFrame, spans: DataFrame, on: list[str]
) -> DataFrame:
    """Add ``enclosed`` to each distinct query: the count of same-key ``spans`` it contains.

    Containment is strict: an enclosed span has a later ``start`` and an earlier ``end``.
    """
    coords = {"x": -(F.col("start") - EPOCH), "y": F.col("end")}
    with_counts = count_dominated_points(
        queries.withColumns(coords), spans.withColumns(coords), on
    )
    return with_counts.select(*queries.columns, F.col("below").alias("enclosed"))


def count_double_overlaps(
    queries: DataFrame, candidates: DataFrame, on: list[str]
) -> DataFrame:
    """Add ``both`` to each distinct query: the count of same-key candidates overlapping both spans.

    Every row has a ``first`` and a ``second`` span, each a non-empty half-open interval stored as a
    struct of ``start`` and ``end``. First spans are compared with first spans, second with second.

    A span overlaps the query if it starts before the query's end, unless it also ends at or before
    the query's start. Applying inclusion-exclusion to both spans gives four dominance counts.
    """

    def explode_corners(
        df: DataFrame, get_endpoint: Callable[[Column, int], Column]
    ) -> DataFrame:
        corners = [
            F.struct(
                F.lit(x_sign).alias("_x_sign"),
                F.lit(y_sign).alias("_y_sign"),
                get_endpoint(F.col("first"), x_sign).alias("x"),
                get_endpoint(F.col("second"), y_sign).alias("y"),
            )
            for x_sign in (1, -1)
            for y_sign in (1, -1)
        ]
        return df.select("*", F.inline(F.array(*corners)))

    corners = explode_corners(
        queries, lambda span, sign: span.end if sign > 0 else span.start + MICROSECOND
    )
    points = explode_corners(
        candidates, lambda span, sign: span.start if sign > 0 else span.end
    )
    return (
        count_dominated_points(corners, points, [*on, "_x_sign", "_y_sign"])
        .groupBy(*queries.columns)
        .agg(F.sum(F.col("_x_sign") * F.col("_y_sign") * F.col("below")).alias("both"))
    )
