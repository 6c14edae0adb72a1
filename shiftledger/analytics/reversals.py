"""Match each reversal in the print log to the label it cancels.

A reversal cancels the latest uncancelled label with the same line and quantity (LIFO), as in
bracket matching. A running sum of +1 per label and -1 per reversal replaces the stack. A label's
level is the sum after it and a reversal's level is the sum before it, so matching rows share a
level. Labels and reversals alternate within a level, so a reversal's label is the previous row at
that level. An unmatched reversal takes the sum to a new minimum and has no previous row.

Labels that are never cancelled do not affect matching, because every later reversal matches a later
label. Nearly all labels are never cancelled, so they are pruned before levels are computed.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.functions.numeric import null_to_zero, total
from shiftledger.functions.shifts import shift_columns_from_timestamp
from shiftledger.operators.ordered import (
    preceding_frame,
    with_running_sums,
    cumulative_frame,
    with_hour_blocks,
    with_previous,
)
from shiftledger.operators.skew import (
    BROADCAST_ROWS,
    measure_key_skew,
    build_lookup_table,
    compute_num_tasks,
)
from shiftledger.operators.warehouse import filter_valid_prints
from shiftledger.sources.schemas import SHIFT_KEY

_MATCH_KEY = ["line", "bottles"]


def _get_nonzero_prints(print_log: DataFrame) -> DataFrame:
    return filter_valid_prints(print_log).filter(F.col("erp_quantity") != 0)


def _prune_unreversed_quantities(
    prints: DataFrame, reversal_keys: DataFrame, key_count: int
) -> DataFrame:
    """Drop prints whose line and quantity have no reversal, if the keys can be broadcast.

    These rows never match, so pruning is optional. It is skipped for large key sets because a
    shuffle join on the match key would send a skewed line to a single task.
    """
    if key_count > BROADCAST_ROWS:
        return prints
    return prints.join(F.broadcast(reversal_keys), _MATCH_KEY, "left_semi")


def _compute_later_claim_bounds(events: DataFrame) -> DataFrame:
    """Compute ``claimed``, an upper bound on each block's labels cancelled by later blocks.

    The bound needs only counts because it assumes a block's reversals precede all of its labels.
    """
    quantity = F.col("erp_quantity")
    later_blocks_window = preceding_frame(
        Window.partitionBy(*_MATCH_KEY).orderBy(F.desc("block"))
    )
    min_balance = F.least(
        F.min(F.col("owed") - F.col("labels")).over(later_blocks_window), F.lit(0)
    )
    return (
        events.filter(F.isnotnull("block"))
        .groupBy(*_MATCH_KEY, "block")
        .agg(
            F.count_if(quantity > 0).alias("labels"),
            F.count_if(quantity < 0).alias("reversals"),
        )
        .withColumn(
            "owed",
            null_to_zero(
                F.sum(F.col("reversals") - F.col("labels")).over(later_blocks_window)
            ),
        )
        .select(*_MATCH_KEY, "block", (F.col("owed") - min_balance).alias("claimed"))
    )


def _filter_match_candidates(events: DataFrame) -> DataFrame:
    """Filter deduplicated prints to reversals and candidate labels (at most two per reversal).

    ``owed`` is a running sum in reverse time order: +1 per reversal and -1 per label. A label that
    takes it to a new minimum matches no reversal in its block, so only later blocks can cancel it.
    """
    partition_cols = [*_MATCH_KEY, "block"]
    descending_window = Window.partitionBy(*partition_cols).orderBy(
        F.desc("man_t_stamp"), "erp_quantity"
    )
    delta = F.when(F.col("erp_quantity") < 0, 1).otherwise(-1)
    return (
        events.withColumn(
            "owed", F.sum(delta).over(cumulative_frame(descending_window))
        )
        .withColumn("lowest", F.min("owed").over(preceding_frame(descending_window)))
        .join(_compute_later_claim_bounds(events), partition_cols, "left")
        .filter(F.col("owed") >= F.least("lowest", -null_to_zero("claimed")))
        .select(events.columns)
    )


def match_reversals(print_log: DataFrame) -> DataFrame:
    """Return each distinct reversal with its label's timestamp and shift, or nulls if unmatched.

    Skewed lines are split into hourly blocks before the first shuffle. The partition count is based
    on the number of prints at first, then on the number of reversals once most labels are pruned.
    """
    spark = print_log.sparkSession
    prints = _get_nonzero_prints(print_log).withColumn("bottles", F.abs("erp_quantity"))
    is_reversal = F.col("erp_quantity") < 0
    skew_stats = measure_key_skew(prints, "line")
    reversal_keys = build_lookup_table(
        prints.filter(is_reversal), _MATCH_KEY, F.count("*").alias("reversals")
    )
    key_count, reversal_count = reversal_keys.agg(
        F.count("*"), total("reversals")
    ).first()

    events = _prune_unreversed_quantities(prints, reversal_keys, key_count)
    events = with_hour_blocks(events, "man_t_stamp", skew_stats.crowded)
    # Without hot keys, Spark folds block to a null constant and partitioning on it adds a shuffle.
    partition_cols = [*_MATCH_KEY, "block"] if skew_stats.crowded_rows else _MATCH_KEY
    events = events.repartition(
        compute_num_tasks(spark, skew_stats.rows), *partition_cols
    ).distinct()
    events = _filter_match_candidates(events).repartition(
        compute_num_tasks(spark, 3 * reversal_count), *partition_cols
    )

    # Break timestamp ties by sorting labels before reversals.
    order_cols = ["man_t_stamp", "is_reversal"]
    sum_exprs = {"height": F.when(is_reversal, -1).otherwise(1)}
    height_df = with_running_sums(
        events.withColumn("is_reversal", is_reversal), _MATCH_KEY, order_cols, sum_exprs
    )
    level_df = height_df.withColumn("level", F.col("height") + is_reversal.cast("int"))
    paired_df = with_previous(
        level_df, [*_MATCH_KEY, "level"], order_cols, "man_t_stamp"
    )

    label_shift_cols = shift_columns_from_timestamp("previous")
    reversal_shift_cols = shift_columns_from_timestamp("man_t_stamp")
    date_differs, shift_differs = (
        label_shift_cols[name] != reversal_shift_cols[name] for name in label_shift_cols
    )
    return paired_df.filter(is_reversal).select(
        "line",
        "man_t_stamp",
        "erp_quantity",
        F.col("previous").alias("label_at"),
        *(value.alias(f"label_{name}") for name, value in label_shift_cols.items()),
        (date_differs | shift_differs).alias("crosses_shift"),
    )


def compute_reversal_adjustments(matches: DataFrame) -> DataFrame:
    """Compute per-shift warehouse adjustments that reassign reversals to their labels' shifts.

    ``given_back`` counts bottles reversed in this shift but labelled in another. ``taken`` counts
    bottles labelled in this shift but reversed in another. Adjustments sum to zero for each line.
    """
    bottles = -F.col("erp_quantity")
    stacked_shifts = F.stack(
        F.lit(2),
        *shift_columns_from_timestamp("man_t_stamp").values(),
        F.lit(False),
        "label_shift_date",
        "label_shift",
        F.lit(True),
    )
    is_label = F.col("is_label")
    return (
        matches.filter("crosses_shift")
        .select(
            "line",
            "erp_quantity",
            stacked_shifts.alias("shift_date", "shift", "is_label"),
        )
        .groupBy(*SHIFT_KEY)
        .agg(
            total(F.when(~is_label, bottles)).alias("given_back"),
            total(F.when(is_label, bottles)).alias("taken"),
        )
        .withColumn("adjustment", F.col("given_back") - F.col("taken"))
    )
