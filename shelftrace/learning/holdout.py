"""Hold out the last week of history as a test set for model evaluation."""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shelftrace.runtime import create_small_df
from shelftrace.sinks.csv import write_new_csv
from shelftrace.sources.warehouse import Warehouse

TEST_DAYS = 7


def get_test_start_date(warehouse: Warehouse) -> date:
    """Return the start of the `TEST_DAYS` days ending on the latest demand date, or a placeholder if there is none."""
    latest_date = warehouse["demand_lines"].agg(F.max("report_date")).first()[0]
    return (latest_date or date(1970, 1, 1)) - timedelta(days=TEST_DAYS - 1)


def write_scores(
    spark: SparkSession, output: str, metric: str, scores: Mapping[str, float | None]
) -> None:
    """Write each method's test set score as CSV to `<output>/scores`."""
    rows = [
        (method, metric, None if score is None else float(score))
        for method, score in scores.items()
    ]
    scores_df = create_small_df(
        spark, rows, "method string, metric string, score double"
    )
    write_new_csv(scores_df.coalesce(1), f"{output}/scores")
