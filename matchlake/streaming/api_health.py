"""Monitor failures and throttling per API endpoint while extracts run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, regexp_replace, window

from matchlake.sources.service import HTTP_TOO_MANY_REQUESTS, is_good_answer
from matchlake.sources.warehouse import Warehouse
from matchlake.streaming.outputs import ChangeLog, Output
from matchlake.streaming.replay import DEFAULT_DELIVERIES, replay

# Matches a URL path segment consisting only of digits.
_ID_SEGMENT_PATTERN = r"(?<![^/])[0-9]+(?![^/])"


def _health_change_log(warehouse: Warehouse) -> ChangeLog:
    return ChangeLog(warehouse, "api_health", ["endpoint", "period_start"])


def watch_api_health(warehouse: Warehouse, answers: DataFrame) -> list[Output]:
    """Maintain endpoint metrics in ``api_health`` over 30-minute windows with a 10-minute slide."""
    calls = answers.select(
        regexp_replace("url", _ID_SEGMENT_PATTERN, "{}").alias("endpoint"),
        "responded_at",
        "status",
        (~is_good_answer()).alias("failed"),
    )
    window_metrics = (
        calls.groupBy("endpoint", window("responded_at", "30 minutes", "10 minutes"))
        .agg(
            count("*").alias("calls"),
            count_if("failed").alias("failures"),
            count_if(col("status") == HTTP_TOO_MANY_REQUESTS).alias("throttled"),
        )
        .selectExpr(
            "endpoint",
            "window.start AS period_start",
            "calls",
            "failures",
            "throttled",
            "failures / calls AS failure_rate",
        )
    )
    return [_health_change_log(warehouse).output(window_metrics)]


def stream_api_health(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Replay recorded API responses and track failures per endpoint over sliding windows.

    Timeouts and truncated response bodies also count as failures.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    responses = warehouse.read("api_responses")
    replay(warehouse, watch_api_health, {"api_responses": responses}, deliveries)
    return _health_change_log(warehouse).current()
