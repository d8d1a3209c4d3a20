"""Recommend untested settings to try next.

Tests run on different machines at different times, so only within-test differences reflect the
settings. A response surface is fitted to those differences for each lane. To limit extrapolation,
each candidate is a measured scenario with one high-lane setting changed to an adjacent tested
value. Every recommendation has distinct high-lane settings that have never been measured.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    concat_ws,
    exp,
    explode,
    format_string,
    get,
    lag,
    lead,
    least,
    lit,
    ln,
    posexplode,
    row_number,
    struct,
    transform,
    when,
)

from lanemeter.functions.lanes import HIGH, LOW, PRIORITY_LANES
from lanemeter.functions.settings import SETTING_COLUMNS, SOCKET_BUDGET, all_positive
from lanemeter.operators.joins import broadcast_if_small, join_totals
from lanemeter.operators.regression import least_squares
from lanemeter.plans.tuning.results import (
    pivot_lanes,
    measured_rows,
    read_scenarios_and_reports,
)
from lanemeter.session import checkpointed

_RIDGE_PENALTIES = (0.01, 0.1, 1.0, 10.0, 100.0)


def fit_response_surface(measured: DataFrame) -> DataFrame:
    """Fit a response surface per lane to `measured_rows` with positive load, settings and latency.

    The result has the feature `coefficients`, the feature means (`centre`) and the mean log
    latency (`level`). Load is included as a covariate so its effect is not attributed to a setting.
    """
    load_features = [
        ln("num_mail"),
        col("load_mode").eqNullSafe("burst").cast("double"),
    ]
    feature_exprs = [*_build_features(array(*SETTING_COLUMNS)), *load_features]
    feature_cols = [f"x{i}" for i in range(len(feature_exprs))]
    columns = [*feature_cols, "y"]
    training = measured.select(
        "test_id", "lane", *feature_exprs, ln("mean_avg_s")
    ).toDF("test_id", "lane", *columns)
    test_means = training.groupBy("test_id", "lane").agg(
        *(avg(c).alias(f"m{c}") for c in columns)
    )
    demeaned = join_totals(training, test_means, ["test_id", "lane"]).selectExpr(
        "lane", *(f"{c} - m{c} AS {c}" for c in columns)
    )
    lane_means = training.groupBy("lane").agg(
        array(*map(avg, feature_cols)).alias("centre"), avg("y").alias("level")
    )
    surfaces = least_squares(demeaned, ["lane"], feature_cols, "y", _RIDGE_PENALTIES)
    return surfaces.join(lane_means, "lane")


def predict_latency_seconds(surfaces: DataFrame, lane: str, settings: Column) -> Column:
    """Predict latency for an array of the five settings, assuming an average test and load."""
    surface = surfaces.filter(col("lane") == lane).first()
    if surface is None:
        return lit(None).cast("double")
    terms = zip(_build_features(settings), surface.centre, surface.coefficients)
    return exp(
        surface.level + sum((value - mean) * weight for value, mean, weight in terms)
    )


def settings_recommendation(
    scenarios: DataFrame,
    reports: DataFrame,
    top_n: int = 10,
    high_weight: float = 0.9,
    budget: int = SOCKET_BUDGET,
) -> DataFrame:
    """Return the top untested high-lane settings, each with the best low lane within budget.

    Candidates are ranked by the weighted geometric mean of the two predicted latencies, with
    `high_weight` on the high lane. `change` describes how the pair differs from a measured scenario.
    """
    is_valid = all_positive("num_mail", *SETTING_COLUMNS) & (col("mean_avg_s") > 0)
    measured = checkpointed(
        measured_rows(scenarios.filter(all_positive(*SETTING_COLUMNS)), reports)
    )
    surfaces = checkpointed(fit_response_surface(measured.filter(is_valid)))
    tested_pairs = (
        pivot_lanes(measured, settings=array(*SETTING_COLUMNS))
        .select(*(col(f"{lane}.settings").alias(lane) for lane in PRIORITY_LANES))
        .distinct()
    )
    tested_high = measured.filter(col("lane") == HIGH).select(
        array(*SETTING_COLUMNS).alias(HIGH)
    )
    high, low = col(HIGH), col(LOW)
    candidates = (
        _generate_neighbours(tested_pairs, tested_high)
        .join(tested_high.distinct(), HIGH, "left_anti")
        .select(
            concat_ws("/", high.cast("array<string>")).alias("high_settings"),
            concat_ws("/", low.cast("array<string>")).alias("low_settings"),
            (_socket_count(high) + _socket_count(low)).alias("sockets"),
            predict_latency_seconds(surfaces, HIGH, high).alias("expected_high_s"),
            predict_latency_seconds(surfaces, LOW, low).alias("expected_low_s"),
            "change",
        )
        .filter(col("sockets") < budget)
    )
    cost = high_weight * ln("expected_high_s") + (1 - high_weight) * ln(
        "expected_low_s"
    )
    min_cost_pair = F.min(struct(cost.alias("cost"), *candidates.columns)).alias("pair")
    best_pairs = candidates.groupBy("high_settings").agg(min_cost_pair).select("pair.*")
    sort_cols = ["cost", "high_settings"]
    rank = row_number().over(Window.orderBy(*sort_cols)).alias("place")
    return best_pairs.orderBy(*sort_cols).limit(top_n).select(rank, *candidates.columns)


def _build_features(settings: Column) -> list[Column]:
    """Build linear and quadratic terms for each log setting, plus effective parallelism."""
    logs = [ln(settings[i]) for i in range(len(SETTING_COLUMNS))]
    partitions, consumers, threads = logs[:3]
    parallelism = [least(partitions, consumers), least(partitions, consumers, threads)]
    return [*logs, *(log * log for log in logs), *parallelism]


def _socket_count(settings: Column) -> Column:
    consumers, batch = (
        settings[SETTING_COLUMNS.index(n)] for n in ("consumer_count", "batch_size")
    )
    return consumers.cast("bigint") * batch


def _generate_neighbours(tested_pairs: DataFrame, tested_high: DataFrame) -> DataFrame:
    """Return distinct settings pairs made by moving one high-lane setting to an adjacent value."""
    exploded = posexplode(HIGH).alias("index", "value")
    window = Window.partitionBy("index").orderBy("value")
    adjacent = array_compact(
        array(lag("value").over(window), lead("value").over(window))
    )
    transitions = checkpointed(
        tested_high.select(exploded)
        .distinct()
        .withColumn("new_value", adjacent)
        .withColumn("new_value", explode("new_value"))
    )
    moves = tested_pairs.select("*", exploded).join(
        broadcast_if_small(transitions), ["index", "value"]
    )
    new_settings = transform(
        HIGH,
        lambda value, i: when(col("index") == i, col("new_value")).otherwise(value),
    )
    setting_name = get(lit(list(SETTING_COLUMNS)), "index")
    change = format_string(
        "%s %s from %d to %d", lit(HIGH), setting_name, "value", "new_value"
    )
    return moves.groupBy(new_settings.alias(HIGH), LOW).agg(
        F.min(change).alias("change")
    )


def settings_recommendation_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten untested settings within the socket budget, favouring the high lane."""
    return settings_recommendation(*read_scenarios_and_reports(spark, data_dir))
