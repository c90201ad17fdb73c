"""Approximate statistics with stated error bounds, for cheap dashboards at scale.

All three are single aggregations with map-side partial states, so their
shuffles carry sketches or per-key counts rather than rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblogs.functions.columns import log_date
from weblogs.operators.enrich import match_endpoint_templates


def approx_response_time_quantiles(
    logs: DataFrame, endpoints: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Median, 95th and 99th percentile response time per path template.

    `percentile_approx` returns values of the data whose rank error is at most
    `1/accuracy` of the group size; the request count is exact.
    """
    q = F.percentile_approx("response_time", [0.5, 0.95, 0.99], accuracy)
    return (
        match_endpoint_templates(logs.select("endpoint", "response_time"), endpoints)
        .groupBy("path_template")
        .agg(F.count(F.lit(1)).alias("requests"), q.alias("_q"))
        .select(
            "path_template",
            "requests",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p95"),
            F.col("_q")[2].alias("p99"),
        )
    )


def approx_distinct_ips_by_date(logs: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct client addresses per date (malformed timestamps form a NULL date).

    An HLL sketch per date is merged across tasks; with `lg_config_k = 14` the
    relative standard error is under 1%. Small groups stay in the sketch's
    exact list and set modes, so they come out exact. Sketches skip empty
    strings, so each address goes in behind a fixed character.
    """
    return (
        logs.select(log_date("timestamp").alias("date"), "ip_address")
        .groupBy("date")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), "ip_address"), lg_config_k)).cast("double").alias("distinct_ips"))
        .orderBy(F.asc_nulls_first("date"))
    )


def heavy_hitter_ips(logs: DataFrame, share: float = 0.01) -> DataFrame:
    """Client addresses holding at least `share` of all rows, with their counts.

    Counts per address are combined map-side, so a hot address costs one
    partial count per task. The threshold is applied after one global total,
    and only the (few) heavy hitters are returned; the counts are exact,
    which is within any stated error.
    """
    per_ip = logs.groupBy("ip_address").agg(F.count(F.lit(1)).alias("est_count"))
    # The total is one number; it becomes a literal of the filter.
    n = logs.count()
    return (
        per_ip.filter(F.col("ip_address").isNotNull() & (F.col("est_count") >= F.lit(share * n)))
        .orderBy(F.desc("est_count"), "ip_address")
    )
