"""Clean a raw panel into cells, split it at the cutoff, and profile it."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallycast.functions.numbers import DEFAULT_COUNT_DIGITS, is_count, parse_count
from tallycast.functions.periods import is_period_label

# HyperLogLog sketches with 2**14 buckets have a typical relative error of 0.8%.
SKETCH_BITS = 14

# Sentinel for a cell with no valid count. It is smaller than any valid count.
_INVALID_COUNT = -1.0


def has_cell_key(grain: str = "year_week") -> Column:
    """Check whether a raw row has a non-null series and a valid period label."""
    return F.col("series").isNotNull() & is_period_label(grain, F.col("year_week"))


def filter_valid_rows(raw_panel: DataFrame) -> DataFrame:
    """Keep the rows with a valid weekly cell key and a valid count, without deduplicating."""
    return raw_panel.filter(has_cell_key() & is_count(F.col("target")))


def _aggregate_cell_blocks(
    raw_panel: DataFrame, count: Column, grain: str = "year_week"
) -> DataFrame:
    """Take the maximum `count` per cell. Restated counts only increase, so the maximum is the latest value.

    The ten labels that share a prefix (`stem`) and differ in their last digit are packed into one `counts` array.
    Map-side aggregation reduces even heavily skewed series to these rows, so shuffles move one row per ten cells.
    """
    keyed_rows = raw_panel.filter(has_cell_key(grain)).select(
        "series",
        F.substring("year_week", 1, F.octet_length("year_week") - 1).alias("stem"),
        F.substring("year_week", -1, 1).try_cast("int").alias("digit"),
        count.alias("count"),
    )
    max_counts = (
        F.max(F.when(F.col("digit") == digit, F.col("count"))) for digit in range(10)
    )
    blocks = keyed_rows.groupBy("series", "stem").agg(
        F.array(*max_counts).alias("counts")
    )
    return blocks.filter(F.array_max("counts").isNotNull())


def _explode_cell_blocks(blocks: DataFrame) -> DataFrame:
    return (
        blocks.select("series", "stem", F.posexplode("counts").alias("digit", "target"))
        .filter(F.col("target").isNotNull())
        .select(
            "series",
            F.concat("stem", F.col("digit").cast("string")).alias("year_week"),
            "target",
        )
    )


def clean_cells(raw_panel: DataFrame) -> DataFrame:
    """Drop invalid rows and deduplicate by series and week, keeping the maximum count."""
    return _explode_cell_blocks(
        _aggregate_cell_blocks(raw_panel, parse_count(F.col("target")))
    )


def clean_cells_by_series(raw_panel: DataFrame) -> DataFrame:
    """Return cleaned cells partitioned by series, so per-series windows, aggregations and joins avoid a shuffle."""
    return _explode_cell_blocks(
        _aggregate_cell_blocks(raw_panel, parse_count(F.col("target"))).repartition(
            "series"
        )
    )


def clean_histories(
    raw_panel: DataFrame,
    *,
    keep_unusable: bool = False,
    digits: int = DEFAULT_COUNT_DIGITS,
    grain: str = "year_week"
) -> DataFrame:
    """Return one row per series, with its cleaned cells in a `cells` array sorted by ascending week.

    With `keep_unusable`, a cell that appears in the input without any valid count is kept with a null target. With
    a different `grain`, the `year_week` column holds that grain's labels.
    """
    count = parse_count(F.col("target"), digits)
    blocks = _aggregate_cell_blocks(
        raw_panel,
        F.coalesce(count, F.lit(_INVALID_COUNT)) if keep_unusable else count,
        grain,
    )

    def expand_prefix(prefix: Column) -> Column:
        return F.array(*(F.concat(prefix, F.lit(str(digit))) for digit in range(10)))

    weeks = F.flatten(F.transform("blocks.stem", expand_prefix))
    counts = F.flatten("blocks.counts")
    cells = F.filter(
        F.arrays_zip("year_week", "target"), lambda cell: cell.target.isNotNull()
    )
    if keep_unusable:
        cells = F.transform(
            cells,
            lambda cell: cell.withField(
                "target", F.when(cell.target >= 0, cell.target)
            ),
        )
    return (
        blocks.groupBy("series")
        .agg(F.sort_array(F.collect_list(F.struct("stem", "counts"))).alias("blocks"))
        .withColumns({"year_week": weeks, "target": counts})
        .select("series", cells.alias("cells"))
    )


def filter_train_split(panel: DataFrame, cutoff: str) -> DataFrame:
    """Keep the rows before the cutoff, compared lexicographically. The cutoff week itself is held out."""
    return panel.filter(F.col("year_week") < cutoff)


def with_start_and_split(cells: DataFrame, cutoff: str) -> DataFrame:
    """Add `mindate` (the first week of the cell's series) and `split` (`train` or `holdout`)."""
    return cells.withColumns(
        {
            "mindate": F.min("year_week").over(Window.partitionBy("series")),
            "split": F.when(F.col("year_week") < cutoff, "train").otherwise("holdout"),
        }
    )


def compute_running_stats(cells: DataFrame) -> DataFrame:
    """Compute each series' running count, running sum and latest value by week, without building prefix arrays."""
    running_window = (
        Window.partitionBy("series")
        .orderBy("year_week")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return cells.select(
        "series",
        "year_week",
        F.count("*").over(running_window).alias("prefix_size"),
        F.sum("target").over(running_window).alias("running_sum"),
        F.col("target").alias("last_value"),
    )


def preview_cells(raw_panel: DataFrame, limit: int) -> DataFrame:
    """Return a deterministic preview of the first `limit` cells by week and series, with row numbers.

    These cells fall within the first `limit` non-empty weeks, so only the rows from those weeks are shuffled.
    """
    weeks = (
        filter_valid_rows(raw_panel)
        .select("year_week")
        .distinct()
        .orderBy("year_week")
        .limit(limit)
    )
    candidate_rows = raw_panel.filter(
        F.col("year_week") <= weeks.agg(F.max("year_week")).scalar()
    )
    first_cells = (
        clean_cells(candidate_rows).orderBy("year_week", "series").limit(limit)
    )
    packed = first_cells.agg(
        F.sort_array(F.collect_list(F.struct("year_week", "series", "target"))).alias(
            "cells"
        )
    )
    return packed.select(F.posexplode("cells")).select(
        (F.col("pos") + 1).alias("row_no"), "col.*"
    )


def profile_splits(cells: DataFrame, cutoff: str) -> DataFrame:
    """Compute the exact size, period range and mean count of the `train`, `holdout` and `full` splits in one pass."""
    marginals = (
        cells.withColumn("is_train", F.col("year_week") < cutoff)
        .groupingSets([["series"], ["year_week"]], "series", "year_week")
        .agg(
            F.bool_or("is_train").alias("in_train"),
            F.bool_or(~F.col("is_train")).alias("in_holdout"),
            F.count("*").alias("n_cells"),
            F.count("target").alias("n_known"),
            F.sum("target").alias("total"),
        )
    )

    def build_profile(split: str, in_split: Column) -> Column:
        week = F.when(in_split, F.col("year_week"))
        n_cells, n_known, total = (
            F.sum(F.when(week.isNotNull(), F.col(name)))
            for name in ("n_cells", "n_known", "total")
        )
        return F.struct(
            F.lit(split).alias("split"),
            F.zeroifnull(n_cells).alias("n_cells"),
            F.count(F.when(in_split, F.col("series"))).alias("n_series"),
            F.count(week).alias("n_periods"),
            F.min(week).alias("min_period"),
            F.max(week).alias("max_period"),
            F.try_divide(total, n_known).alias("mean_target"),
        )

    splits = {
        "train": F.col("in_train"),
        "holdout": F.col("in_holdout"),
        "full": F.lit(True),
    }
    profiles = F.array(
        *(build_profile(split, in_split) for split, in_split in splits.items())
    )
    return marginals.agg(profiles.alias("profiles")).select(F.inline("profiles"))


def approx_profile_splits(raw_panel: DataFrame, cutoff: str) -> DataFrame:
    """Approximately profile the `train` and `full` splits of a raw panel, shuffling sketches instead of rows."""
    split_stats = (
        raw_panel.filter(has_cell_key())
        .withColumn("count", parse_count(F.col("target")))
        .groupBy((F.col("year_week") < cutoff).alias("is_train"))
        .agg(
            # Hash the name first: sketches ignore the empty string, which is a valid series name.
            F.hll_sketch_agg(F.xxhash64("series"), SKETCH_BITS).alias("series"),
            F.hll_sketch_agg("year_week", SKETCH_BITS).alias("periods"),
            F.count("*").alias("n_rows"),
            F.min("year_week").alias("first"),
            F.max("year_week").alias("last"),
            F.sum("count").alias("total"),
            F.count("count").alias("n_known"),
        )
    )

    def build_profile(split: str, in_split: Column) -> Column:
        split_cols = {
            name: F.when(in_split, F.col(name)) for name in split_stats.columns
        }
        return F.struct(
            F.lit(split).alias("split"),
            F.hll_sketch_estimate(F.hll_union_agg(split_cols["series"])).alias(
                "n_series"
            ),
            F.hll_sketch_estimate(F.hll_union_agg(split_cols["periods"])).alias(
                "n_periods"
            ),
            F.zeroifnull(F.sum(split_cols["n_rows"])).alias("n_rows"),
            F.min(split_cols["first"]).alias("min_period"),
            F.max(split_cols["last"]).alias("max_period"),
            F.try_divide(
                F.sum(split_cols["total"]), F.sum(split_cols["n_known"])
            ).alias("mean_target"),
        )

    profiles = F.array(
        build_profile("train", F.col("is_train")), build_profile("full", F.lit(True))
    )
    return split_stats.agg(profiles.alias("profiles")).select(F.inline("profiles"))
