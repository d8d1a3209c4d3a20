"""Model a topic lane's latency as a function of load and settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exp, lit, ln

from lanemeter.functions.settings import (
    SETTING_COLUMNS,
    all_not_null,
    all_positive,
    format_settings,
)
from lanemeter.operators.joins import broadcast_if_small
from lanemeter.operators.regression import least_squares, linear_score
from lanemeter.operators.ridge import fit_two_way_effects
from lanemeter.plans.tuning.results import measured_rows, read_scenarios_and_reports
from lanemeter.plans.tuning.sheet import SCENARIO_LANE_KEYS
from lanemeter.session import checkpointed, new_scratch_path
from lanemeter.sinks.tables import Table
from lanemeter.sources.tables import read_with_schema, table_path

_NUMERIC_COLUMNS = ("num_mail", *SETTING_COLUMNS)
FEATURES = ("constant", *(f"ln_{name}" for name in _NUMERIC_COLUMNS), "is_burst")
MODEL_SCHEMA = "lane STRING, training_rows BIGINT, coefficients ARRAY<DOUBLE>"


def fit_latency_model(measured: DataFrame) -> DataFrame:
    """Regress log latency on `FEATURES` and return the least-squares `coefficients` per lane."""
    training = _with_features(measured.filter(col("mean_avg_s") > 0))
    return least_squares(
        training.withColumn("y", ln("mean_avg_s")), ["lane"], FEATURES, "y"
    )


def predict_latency(scenarios: DataFrame, model: DataFrame) -> DataFrame:
    """Return the scenarios with positive load and settings, adding the model's `predicted_s`."""
    scored = _with_features(scenarios).join(broadcast_if_small(model), "lane", "left")
    return scored.select(
        *scenarios.columns, exp(linear_score(FEATURES)).alias("predicted_s")
    )


def load_latency_model(spark: SparkSession, model_path: str) -> DataFrame:
    """Load the latest model that `latency_model_job` saved at `model_path`."""
    return Table(spark, model_path, MODEL_SCHEMA).latest()


def latency_model_job(
    spark: SparkSession, scenarios_path: str, reports_path: str, model_path: str
) -> DataFrame:
    """Fit and save each lane's latency model, then score measured and unmeasured scenarios."""
    scenarios = read_with_schema(spark, scenarios_path, "scenarios")
    measured = checkpointed(
        measured_rows(
            scenarios, read_with_schema(spark, reports_path, "consumer_reports")
        )
    )
    saved_model = Table(spark, model_path, MODEL_SCHEMA).append(
        fit_latency_model(measured)
    )
    measurements = measured.select(
        *SCENARIO_LANE_KEYS, col("mean_avg_s").alias("measured_s")
    )
    return (
        predict_latency(scenarios, saved_model)
        .join(measurements, list(SCENARIO_LANE_KEYS), "left")
        .select(*SCENARIO_LANE_KEYS, "measured_s", "predicted_s")
    )


def setting_ratings(scenarios: DataFrame, reports: DataFrame) -> DataFrame:
    """Estimate the latency of each lane's settings in an average test.

    Identical settings give different results across tests, so the model fits a per-test offset.
    Estimates for settings with few observations are shrunk towards the lane's mean.
    """
    observations = (
        measured_rows(scenarios.filter(all_not_null(*SETTING_COLUMNS)), reports)
        .filter(col("mean_avg_s") > 0)
        .withColumns({"settings": format_settings(), "y": ln("mean_avg_s")})
    )
    effects = fit_two_way_effects(observations, ["lane"], "test_id", "settings", "y")
    return effects.select(
        "lane", "settings", "observations", exp("fitted").alias("rated_s")
    )


def _with_features(df: DataFrame) -> DataFrame:
    is_burst = col("load_mode").eqNullSafe("burst").cast("double")
    feature_exprs = (lit(1.0), *map(ln, _NUMERIC_COLUMNS), is_burst)
    return df.filter(all_positive(*_NUMERIC_COLUMNS)).withColumns(
        dict(zip(FEATURES, feature_exprs))
    )


def latency_model_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the latency model on load and settings, and predict latency for every scenario."""
    input_paths = (
        table_path(data_dir, table) for table in ("scenarios", "consumer_reports")
    )
    return latency_model_job(
        spark, *input_paths, new_scratch_path(spark, "latency-model")
    )


def setting_ratings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate settings across tests, controlling for per-test offsets."""
    return setting_ratings(*read_scenarios_and_reports(spark, data_dir))
