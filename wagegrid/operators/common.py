"""Small DataFrame building blocks shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagegrid.session import checkpointed


def reasons_array(*pairs: tuple[Column, str]) -> Column:
    """Sorted array of the reason codes whose condition holds (null counts as
    false); empty when none applies."""
    items = [F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for cond, code in pairs]
    return F.array_sort(F.array_compact(F.array(*items)))


def not_equal_null_safe(a: Column, b: Column) -> Column:
    """True when the values differ; a null against a non-null differs and two
    nulls agree."""
    return ~a.eqNullSafe(b)


def mismatch_array(pairs: list[tuple[str, Column, Column]]) -> Column:
    """Sorted names of the columns whose stored and expected values differ."""
    return reasons_array(*[(not_equal_null_safe(a, b), name) for name, a, b in pairs])


def global_row_number(df: DataFrame, order: list[Column], name: str = "sort_rank") -> DataFrame:
    """A 1-based rank over the whole DataFrame without moving all rows into one
    task.

    The rows are range-partitioned and sorted, the sorted result is
    checkpointed so that both passes see the same partitioning, each
    partition's row count gives its offset, and a row's rank is its offset
    plus its position within the partition. ``order`` must be a total order.
    """
    sorted_df = (df.orderBy(*order)
                 .withColumn("_part", F.spark_partition_id())
                 .transform(checkpointed))
    counts = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1))).alias("_offset"))
    within = Window.partitionBy("_part").orderBy(*order)
    return (sorted_df.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0))
                               + F.row_number().over(within)).cast("int"))
            .drop("_part", "_offset"))


def count_distinct_rows(df: DataFrame, key: list[str], row_cols: list[str]) -> DataFrame:
    """Per key: rows counted with copies, and distinct complete rows.

    Rows are first reduced to distinct complete rows with their multiplicity,
    so both counts come from two partial aggregations and no key's rows are
    held together.
    """
    per_row = df.groupBy(*row_cols).agg(F.count(F.lit(1)).alias("_copies"))
    return per_row.groupBy(*key).agg(
        F.sum("_copies").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"))


def likely_in(df: DataFrame, keys: DataFrame, column: str, max_words: int = 1 << 20) -> DataFrame:
    """The rows of ``df`` whose ``column`` is in that of ``keys``, and few others.

    A Bloom filter of the keys turns the others away before anything costly is done
    with them; join afterwards for an exact answer. It has about 12 bits for each
    key, in at most ``max_words`` words of 64 bits, so it can travel to all tasks;
    with more keys it lets more rows pass, never fewer.
    """
    words, wanted = 1, keys.count()
    while words * 5 < wanted and words < max_words:
        words *= 2
    place = F.pmod(F.xxhash64(column), F.lit(words))
    spread = F.xxhash64(F.lit("bits"), column)
    one = lambda k: F.call_function("shiftleft", F.lit(1).cast("bigint"), F.shiftrightunsigned(spread, 6 * k).bitwiseAND(63).cast("int"))
    bits = one(0).bitwiseOR(one(1)).bitwiseOR(one(2)).bitwiseOR(one(3))
    table = (keys.select(place.alias("_word"), bits.alias("_bits")).groupBy("_word")
             .agg(F.bit_or("_bits").alias("_set")))
    return (df.withColumns({"_word": place, "_bits": bits}).join(F.broadcast(table), "_word")
            .filter(F.col("_set").bitwiseAND(F.col("_bits")) == F.col("_bits")).select(df.columns))
