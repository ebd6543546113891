"""Exploratory statistics: class balance, amounts, hours and the anonymised components. Results are not rounded."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipewatch.functions import clock, money
from swipewatch.functions.outcomes import class_counts, class_name, is_fraud, is_legit
from swipewatch.operators.distribution import (
    build_amount_distribution,
    histogram,
    quantile_cents,
    value_ranges,
)
from swipewatch.operators.sampling import exact_sample
from swipewatch.policy import FRAUD, LEGIT, SEED
from swipewatch.sources.tables import COMPONENTS

# The quantiles reported for tier and rule cutoffs.
CUTOFF_QUANTILES = (0.01, 0.05, 0.10, 0.25, 0.50, 0.75, 0.90, 0.95, 0.99)

# Amount histogram specs: (name, class, bin count, offset in cents). The offset lets zero amounts fit on a log axis.
AMOUNT_SERIES = (
    ("legit_80", LEGIT, 80, 1),
    ("fraud_80", FRAUD, 80, 1),
    ("fraud_50", FRAUD, 50, 0),
)

WHISKER_IQR_MULTIPLIER = 1.5


def class_balance(transactions: DataFrame) -> DataFrame:
    """Return the row count, percentage share and ratio of other-class rows to own rows for each class present."""
    count = F.col("txn_count")
    total = F.sum(count).over(Window.partitionBy())
    counts_by_class = transactions.groupBy("class").agg(F.count("*").alias("txn_count"))
    return counts_by_class.select(
        "class",
        class_name().alias("class_name"),
        count,
        (count * 100 / total).alias("share_pct"),
        ((total - count) / count).alias("others_per_row"),
    )


def describe_amounts(transactions: DataFrame) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles of the amount per class."""
    moments = transactions.groupBy("class").agg(
        F.count("*").alias("txn_count"),
        (F.sum(money.cents()) / (F.count("*") * 100)).alias("mean_amount"),
        (F.stddev_samp(money.cents()) / 100).alias("std_amount"),
    )
    order_statistics = (
        build_amount_distribution(transactions, ["class"])
        .groupBy("class")
        .agg(
            money.dollars(F.min("cents"), 12).alias("min_amount"),
            *[
                (quantile_cents(percent / 100) / 100).alias(f"q{percent}")
                for percent in (25, 50, 75)
            ],
            money.dollars(F.max("cents"), 12).alias("max_amount"),
        )
    )
    return moments.join(order_statistics, "class")


def amount_boxplot(transactions: DataFrame) -> DataFrame:
    """Return quartiles, whiskers and outlier counts per class. Computed in cents, where all are exact as doubles."""
    amount_distribution = build_amount_distribution(transactions, ["class"])
    quartiles = amount_distribution.groupBy("class").agg(
        quantile_cents(0.25).alias("q1"),
        quantile_cents(0.5).alias("median"),
        quantile_cents(0.75).alias("q3"),
    )
    cents = F.col("cents")
    q1 = F.col("q1")
    q3 = F.col("q3")
    is_low_outlier = cents < q1 - WHISKER_IQR_MULTIPLIER * (q3 - q1)
    is_high_outlier = cents > q3 + WHISKER_IQR_MULTIPLIER * (q3 - q1)
    boxplot_stats = (
        amount_distribution.join(F.broadcast(quartiles), "class")
        .groupBy(*quartiles.columns)
        .agg(
            F.least(F.min(F.when(~is_low_outlier, cents)), q1).alias("whisker_low"),
            F.greatest(F.max(F.when(~is_high_outlier, cents)), q3).alias(
                "whisker_high"
            ),
            F.sum(F.when(is_low_outlier, F.col("rows")).otherwise(0)).alias(
                "outliers_low"
            ),
            F.sum(F.when(is_high_outlier, F.col("rows")).otherwise(0)).alias(
                "outliers_high"
            ),
        )
    )
    cents_columns = ("q1", "median", "q3", "whisker_low", "whisker_high")
    return boxplot_stats.withColumns(
        {name: F.col(name) / 100 for name in cents_columns}
    )


def approximate_amount_quantiles(
    transactions: DataFrame,
    probabilities: Sequence[float] = CUTOFF_QUANTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate amount quantiles per class with a single-pass sketch, to a relative rank error of ``1 / accuracy``."""
    probabilities = list(probabilities)
    quantiles_by_class = transactions.groupBy("class").agg(
        F.count("*").alias("txn_count"),
        F.percentile_approx(money.cents(), probabilities, accuracy).alias("quantiles"),
    )
    return quantiles_by_class.select(
        "*", F.posexplode("quantiles").alias("index", "cents")
    ).select(
        "class",
        F.lit(probabilities)[F.col("index")].cast("decimal(3,2)").alias("p"),
        "txn_count",
        money.dollars(F.col("cents"), 12).alias("amount"),
    )


def _with_series_range(
    values: DataFrame, series_keys: list[str], padding: float
) -> DataFrame:
    """Add each series' ``low`` and ``high`` bounds. The series count is small and fixed, so broadcasting is safe."""
    return values.join(
        F.broadcast(value_ranges(values, series_keys, padding)), series_keys
    )


def amount_histograms(transactions: DataFrame) -> DataFrame:
    """Build each ``AMOUNT_SERIES`` histogram over its own range. Binning uses integer cents, so edges are exact."""
    series_structs = [
        F.when(
            F.col("class") == label,
            F.struct(
                F.lit(name).alias("series"),
                F.lit(bins).alias("bins"),
                (money.cents() + offset).alias("x"),
            ),
        )
        for name, label, bins, offset in AMOUNT_SERIES
    ]
    values = transactions.select(F.inline(F.array(*series_structs))).filter(
        F.col("series").isNotNull()
    )
    low, bins = F.col("low"), F.col("bins")
    span = F.col("high") - low
    bin_index = F.call_function("div", (F.col("x") - low) * bins, span)
    counts = histogram(
        _with_series_range(values, ["series"], 50),
        ["series", "bins", "low", "high"],
        bins,
        bin_index,
    )
    return counts.select(
        "series",
        "bin",
        ((low * bins + F.col("bin") * span) / (bins * 100)).alias("bin_start"),
        ((low * bins + (F.col("bin") + 1) * span) / (bins * 100)).alias("bin_end"),
        "txn_count",
        (F.col("txn_count") / (F.col("series_rows") * (span / (bins * 100)))).alias(
            "density"
        ),
    )


def hourly_volume(transactions: DataFrame) -> DataFrame:
    """Return class counts and fraud rate for all 24 hours, flagging the peaks in fraud rate and legit volume."""
    counts_by_hour = transactions.groupBy(clock.hour_of_day().alias("hour_of_day")).agg(
        *class_counts()
    )
    all_hours = transactions.sparkSession.range(24, numPartitions=1).selectExpr(
        "int(id) AS hour_of_day"
    )
    hourly_stats = all_hours.join(counts_by_hour, "hour_of_day", "left").fillna(0)
    fraud, legit = F.col("fraud"), F.col("legit")
    fraud_rate = fraud * 100 / F.greatest(fraud + legit, F.lit(1))

    def is_peak(metric: Column) -> Column:
        return F.row_number().over(Window.orderBy(metric.desc(), "hour_of_day")) == 1

    return hourly_stats.select(
        "hour_of_day",
        legit.alias("legit_count"),
        fraud.alias("fraud_count"),
        fraud_rate.alias("fraud_rate_pct"),
        is_peak(fraud_rate).alias("is_peak_fraud_rate"),
        is_peak(legit).alias("is_peak_legit_volume"),
    ).orderBy("hour_of_day")


def component_separation(transactions: DataFrame) -> DataFrame:
    """Rank all components by the absolute difference between their fraud and legit means, ignoring nulls."""
    means = transactions.groupBy("class").agg(
        F.array(*map(F.avg, COMPONENTS)).alias("means")
    )
    pivoted_means = means.agg(
        F.max(F.when(is_fraud(), F.col("means"))).alias("fraud"),
        F.max(F.when(is_legit(), F.col("means"))).alias("legit"),
    ).select("*", F.posexplode(F.lit(list(COMPONENTS))).alias("index", "feature"))
    fraud_mean = F.col("fraud")[F.col("index")]
    legit_mean = F.col("legit")[F.col("index")]
    separation = F.abs(fraud_mean - legit_mean)
    return pivoted_means.select(
        "feature",
        fraud_mean.alias("fraud_mean"),
        legit_mean.alias("legit_mean"),
        separation.alias("separation"),
        F.row_number()
        .over(Window.orderBy(separation.desc_nulls_last(), "index"))
        .alias("separation_rank"),
    )


def _top_separating_components(transactions: DataFrame, top_n: int) -> DataFrame:
    """Return one row whose ``names`` array lists the ``top_n`` components by non-null separation, highest first."""
    ranked = component_separation(transactions).filter(F.col("separation").isNotNull())
    sorted_components = F.sort_array(
        F.collect_list(F.struct("separation_rank", "feature"))
    )
    return ranked.agg(F.slice(sorted_components["feature"], 1, top_n).alias("names"))


def component_histograms(
    transactions: DataFrame, top_n: int = 8, bins: int = 80
) -> DataFrame:
    """Build per-class histograms of the ``top_n`` components by separation, each over its own range."""
    names = _top_separating_components(transactions, top_n).first()["names"]
    components = F.array(*names).cast("array<double>")
    values = transactions.select(
        "class", F.posexplode(components).alias("index", "x")
    ).filter(F.col("x").isNotNull())
    low, high = F.col("low"), F.col("high")
    bin_width = (high - low) / bins
    bin_index = F.floor((F.col("x") - low) / (high - low) * bins)
    series_keys = ["index", "class"]
    return histogram(
        _with_series_range(values, series_keys, 0.5),
        [*series_keys, "low", "high"],
        F.lit(bins),
        bin_index,
    ).select(
        F.lit(names).cast("array<string>")[F.col("index")].alias("feature"),
        "class",
        "bin",
        (F.col("index") + 1).alias("separation_rank"),
        low.alias("range_start"),
        bin_width.alias("bin_width"),
        "txn_count",
        (F.col("txn_count") / (F.col("series_rows") * bin_width)).alias("density"),
    )


def correlations(
    df: DataFrame, columns: Sequence[str] = (*COMPONENTS, "amount")
) -> DataFrame:
    """Compute the lower triangle of the Pearson correlation matrix, using pairwise-complete rows.

    Each row's column pairs are generated and aggregated in one stage, so only partial aggregates are shuffled.
    """

    def explode_pair_indices(frame: DataFrame) -> DataFrame:
        with_first_index = frame.withColumn(
            "a", F.explode(F.sequence(F.lit(1), F.lit(len(columns) - 1)))
        )
        return with_first_index.withColumn(
            "b", F.explode(F.sequence(F.lit(0), F.col("a") - 1))
        )

    vectors = df.select(
        F.array(*[F.col(name).cast("double") for name in columns]).alias("values")
    )
    value_pairs = explode_pair_indices(vectors).select(
        "a",
        "b",
        F.col("values")[F.col("a")].alias("x"),
        F.col("values")[F.col("b")].alias("y"),
    )
    has_variance = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    coefficient = F.try_divide(
        F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y")
    )
    clamped_coefficient = F.when(
        F.abs(coefficient) > 1, F.signum(coefficient)
    ).otherwise(coefficient)
    pair_stats = (
        value_pairs.dropna()
        .groupBy("a", "b")
        .agg(
            F.count("*").alias("pair_count"),
            F.when(has_variance, clamped_coefficient).alias("correlation"),
        )
    )
    names = F.lit(list(columns))
    return (
        explode_pair_indices(df.sparkSession.range(1, numPartitions=1))
        .join(pair_stats, ["a", "b"], "left")
        .select(
            names[F.col("a")].alias("feature_a"),
            names[F.col("b")].alias("feature_b"),
            F.coalesce("pair_count", F.lit(0)).alias("pair_count"),
            "correlation",
        )
    )


def scatter_sample(
    transactions: DataFrame, legit_sample_size: int = 3000, seed: int = SEED
) -> DataFrame:
    """Return all fraud rows and ``legit_sample_size`` random legit rows, with the top two components by separation."""
    first, second = (
        component_separation(transactions).orderBy("separation_rank").limit(2).collect()
    )
    points = transactions.select(
        "id",
        "class",
        "amount",
        F.lit(first["feature"]).alias("feature_1"),
        F.col(first["feature"]).alias("value_1"),
        F.lit(second["feature"]).alias("feature_2"),
        F.col(second["feature"]).alias("value_2"),
    )
    legit_points = points.filter(is_legit())
    return points.filter(is_fraud()).union(
        exact_sample(legit_points, legit_sample_size, legit_points.count(), seed)
    )


def overview(transactions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return a one-row summary of class imbalance, amounts, peak hours and the top components by separation.

    Metrics that depend on a missing class are null.
    """
    per_class = (
        build_amount_distribution(transactions, ["class"])
        .groupBy("class")
        .agg(
            (quantile_cents(0.5) / 100).alias("median"),
            money.dollars(F.max("cents"), 12).alias("largest"),
        )
    )
    amount_stats = per_class.agg(
        F.struct(
            F.max(F.when(is_fraud(), F.col("median"))).alias("median_fraud_amount"),
            F.max(F.when(is_legit(), F.col("median"))).alias("median_legit_amount"),
            F.max(F.when(is_fraud(), F.col("largest"))).alias("max_fraud_amount"),
        )
    )
    fraud_count = F.coalesce(F.sum("fraud"), F.lit(0))
    legit_count = F.coalesce(F.sum("legit"), F.lit(0))
    fraud_rate = F.col("fraud") * 100 / (F.col("fraud") + F.col("legit"))
    counts_by_hour = transactions.groupBy(clock.hour_of_day().alias("hour")).agg(
        *class_counts()
    )
    totals = counts_by_hour.agg(
        (fraud_count + legit_count).alias("total_rows"),
        fraud_count.alias("fraud"),
        legit_count.alias("legit"),
        F.when(fraud_count > 0, F.min_by("hour", F.struct(-fraud_rate, "hour"))).alias(
            "peak_fraud_hour"
        ),
        F.when(fraud_count > 0, F.max(fraud_rate)).alias("peak_fraud_rate_pct"),
        F.when(
            legit_count > 0, F.min_by("hour", F.struct(-F.col("legit"), "hour"))
        ).alias("peak_legit_hour"),
    )
    fraud, legit = F.col("fraud"), F.col("legit")
    return totals.withColumns(
        {
            "amounts": amount_stats.scalar(),
            "names": _top_separating_components(transactions, top_n).scalar(),
        }
    ).select(
        "total_rows",
        fraud,
        legit,
        F.try_divide(fraud * 100, F.col("total_rows")).alias("fraud_pct"),
        F.try_divide(legit, fraud).alias("imbalance_ratio"),
        "amounts.*",
        "peak_fraud_hour",
        "peak_fraud_rate_pct",
        "peak_legit_hour",
        F.when(F.size("names") > 0, F.array_join("names", ",")).alias("top_features"),
    )
