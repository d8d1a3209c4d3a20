"""Model the probability of rate limiting as a function of the number of in-flight requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit

from lanemeter.operators.regression import logistic_curve
from lanemeter.plans.mails.attempts import count_open_requests
from lanemeter.session import checkpointed, new_scratch_path
from lanemeter.sinks.tables import Table
from lanemeter.sources.tables import read_with_schema, table_path

MODEL_SCHEMA = "intercept DOUBLE, slope DOUBLE"


def count_rate_limited_by_load(attempts: DataFrame) -> DataFrame:
    """Count total and rate-limited attempts by the run's in-flight requests at their start time."""
    return (
        count_open_requests(attempts)
        .filter(col("started") > 0)
        .groupBy(col("open").alias("in_flight"))
        .agg(F.sum("started").alias("attempts"), F.sum("limited").alias("limited"))
    )


def rate_limit_model_job(
    spark: SparkSession, attempts_path: str, model_path: str
) -> DataFrame:
    """Fit and save a logistic regression, and return the rate-limit probability at each load.

    If the data have no finite fit, the saved coefficients and all probabilities are null.
    """
    counts = checkpointed(
        count_rate_limited_by_load(
            read_with_schema(spark, attempts_path, "send_attempts")
        )
    )
    coefficients = logistic_curve(counts, "in_flight", "attempts", "limited") or (
        None,
        None,
    )
    intercept, slope = (lit(value).cast("double") for value in coefficients)
    model = spark.range(1, numPartitions=1).withColumns(
        {"intercept": intercept, "slope": slope}
    )
    Table(spark, model_path, MODEL_SCHEMA).append(model)
    logit = intercept + slope * col("in_flight")
    return counts.withColumn("probability", 1 / (1 + exp(-logit)))


def rate_limit_model_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of rate limiting by number of in-flight requests."""
    attempts_path = table_path(data_dir, "send_attempts")
    return rate_limit_model_job(
        spark, attempts_path, new_scratch_path(spark, "rate-limit-model")
    )
