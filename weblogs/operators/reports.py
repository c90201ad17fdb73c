"""The dashboard's count reports and their one-pass suite.

Every count is `count(*)` over all rows, repeats included, and a NULL key is a
group of its own (except in `error_frequency`, which keeps error rows only).
Ties in count are broken by key ascending with NULL last, so top-k results
are deterministic. All reports are plain aggregations: Spark combines partial
counts on the map side before the shuffle, which also absorbs hot keys such
as a monitoring address holding a large share of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weblogs.functions.columns import hour_of_day, is_error, log_date


def total_logs(df: DataFrame) -> DataFrame:
    """One row: the number of log rows. Zero means there is nothing to report."""
    return df.agg(F.count(F.lit(1)).alias("total_logs"))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per value of `column`, largest first, ties by value with NULL last."""
    return (
        df.groupBy(column)
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc_nulls_last(column))
    )


def top_values(df: DataFrame, column: str, k: int = 10) -> DataFrame:
    """The `k` most frequent values of `column`; ties at the cut are not all kept.

    `orderBy` directly followed by `limit` plans as a distributed top-k
    (TakeOrderedAndProject): each task keeps only `k` rows.
    """
    return value_counts(df, column).limit(k)


def filter_errors(df: DataFrame) -> DataFrame:
    """Rows whose raw status text starts with 4 or 5, every column unchanged."""
    return df.filter(is_error("status_code"))


def error_frequency(df: DataFrame) -> DataFrame:
    """Error rows per status code, largest first. Empty when there are no errors."""
    return value_counts(filter_errors(df), "status_code")


def with_hour(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Add `hour` (0-23) from the timestamp text; NULL when it is not a real time."""
    return df.withColumn("hour", hour_of_day(ts))


def traffic_by_hour(df: DataFrame) -> DataFrame:
    """Rows per hour of day pooled over all dates, ordered by hour (NULL first)."""
    return (
        df.select(hour_of_day("timestamp").alias("hour"))
        .groupBy("hour")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.asc_nulls_first("hour"))
    )


def traffic_by_date(df: DataFrame) -> DataFrame:
    """Rows per calendar date, ordered by date; malformed timestamps form a NULL date."""
    return (
        df.select(log_date("timestamp").alias("date"))
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.asc_nulls_first("date"))
    )


def traffic_by_date_and_hour(df: DataFrame) -> DataFrame:
    """Rows per (date, hour), to find peaks by date and time of day."""
    return (
        df.select(log_date("timestamp").alias("date"), hour_of_day("timestamp").alias("hour"))
        .groupBy("date", "hour")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.asc_nulls_first("date"), F.asc_nulls_first("hour"))
    )


def hourly_error_counts(df: DataFrame) -> DataFrame:
    """Error rows per (hour of day, status code)."""
    return (
        filter_errors(df)
        .select(hour_of_day("timestamp").alias("hour"), "status_code")
        .groupBy("hour", "status_code")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.asc_nulls_first("hour"), F.desc("count"), "status_code")
    )


def top_ips(df: DataFrame, k: int = 10) -> DataFrame:
    return top_values(df, "ip_address", k)


def top_endpoints(df: DataFrame, k: int = 10) -> DataFrame:
    return top_values(df, "endpoint", k)


def top_referrers(df: DataFrame, k: int = 10) -> DataFrame:
    return top_values(df, "referrer", k)


def method_distribution(df: DataFrame) -> DataFrame:
    return value_counts(df, "method")


def device_distribution(df: DataFrame) -> DataFrame:
    return value_counts(df, "device")


def browser_distribution(df: DataFrame) -> DataFrame:
    return value_counts(df, "browser")


def suspicious_pattern_distribution(df: DataFrame) -> DataFrame:
    return value_counts(df, "suspicious_pattern")


def top_suspicious_ips(df: DataFrame, k: int = 10) -> DataFrame:
    """The `k` addresses with the most rows labelled suspicious (label = 1)."""
    return top_values(df.filter(F.col("label") == 1), "ip_address", k)


def suspicious_pattern_by_severity(df: DataFrame) -> DataFrame:
    """Annotated rows per (attack pattern, severity); a NULL severity is a group."""
    return (
        df.filter(F.col("suspicious_pattern").isNotNull())
        .groupBy("suspicious_pattern", "severity")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), "suspicious_pattern", F.asc_nulls_last("severity"))
    )


def label_distribution(df: DataFrame) -> DataFrame:
    """Rows per training class; always two rows, class 0 and class 1.

    Both counts come from one global aggregate and are unpivoted, so a class
    with no rows still shows with count 0.
    """
    one = F.col("label") == 1
    totals = df.agg(
        F.count_if(~one | one.isNull()).alias("c0"),
        F.count_if(one).alias("c1"),
    )
    return totals.select(
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("label_value"), F.col("c0").alias("count")),
                F.struct(F.lit(1).alias("label_value"), F.col("c1").alias("count")),
            )
        ).alias("r")
    ).select("r.label_value", "r.count")


def response_time_stats(df: DataFrame) -> DataFrame:
    """One row of average (half-to-even, two decimals), maximum and minimum response time.

    NULL response times are ignored; negative and huge values count as they are.
    """
    return df.agg(
        F.bround(F.avg("response_time"), 2).alias("avg"),
        F.max("response_time").alias("max"),
        F.min("response_time").alias("min"),
    )


# Reports of the suite: name -> (key expression, optional column it needs, top-k?)
def _suite_specs(df: DataFrame) -> list[tuple[str, Column, str | None, bool]]:
    return [
        ("error_frequency", F.when(is_error("status_code"), F.col("status_code")), "status_code", False),
        ("traffic_by_hour", hour_of_day("timestamp").cast("string"), "timestamp", False),
        ("top_ips", F.col("ip_address"), "ip_address", True),
        ("top_endpoints", F.col("endpoint"), "endpoint", True),
        ("method_distribution", F.col("method"), "method", False),
        ("device_distribution", F.col("device"), "device", False),
        ("top_referrers", F.col("referrer"), "referrer", True),
        ("suspicious_pattern_distribution", F.col("suspicious_pattern"), "suspicious_pattern", False),
    ]


def report_suite(df: DataFrame, k: int = 10, with_rank: bool = False) -> DataFrame:
    """All count reports as `(report, key, count)` rows from one pass over the logs.

    The reports are grouping sets of one aggregate, so Spark scans the input
    once and expands each row into one row per report before the partial
    count; `grouping_id` tells a real NULL key from a rolled-up column. Top-k
    reports keep their first `k` keys by a `row_number` filter, which Spark
    turns into a per-partition group limit ahead of the shuffle. A report
    whose column is absent from the input is left out.

    With `with_rank`, a `rank` column numbers each report's entries from 1:
    by hour (NULL first) for `traffic_by_hour`, else by count descending with
    ties by key ascending and NULL last.
    """
    present = set(df.columns)
    specs = [s for s in _suite_specs(df) if s[2] in present]
    names = [s[0] for s in specs]
    key_cols = [f"k{i}" for i in range(len(specs))]
    keyed = df.select(*[expr.alias(c) for c, (_, expr, _, _) in zip(key_cols, specs)])
    n = len(key_cols)
    agg = keyed.groupingSets([[F.col(c)] for c in key_cols] + [[]], *key_cols).agg(
        F.count(F.lit(1)).alias("count"), F.grouping_id(*key_cols).alias("gid")
    )
    # With n key columns, the set keeping only column i has every other bit set.
    full = (1 << n) - 1
    report = F.when(F.col("gid") == full, F.lit("total_logs"))
    key = F.lit(None).cast("string")
    for i, name in enumerate(names):
        in_set = F.col("gid") == (full ^ (1 << (n - 1 - i)))
        report = report.when(in_set, F.lit(name))
        key = F.when(in_set, F.col(key_cols[i]).cast("string")).otherwise(key)
    # The rows pass through a one-element generator, so the per-report filters
    # below cannot be pushed under the aggregate: both branches then share
    # one scan and one shuffle instead of expanding the input twice.
    out = agg.select(F.inline(F.array(F.struct(report.alias("report"), key.alias("key"), F.col("count")))))
    # The error report has no NULL group: NULL there means "not an error".
    out = out.filter(~((F.col("report") == "error_frequency") & F.col("key").isNull()))
    top_names = [s[0] for s in specs if s[3]]
    by_count = Window.partitionBy("report").orderBy(F.desc("count"), F.asc_nulls_last("key"))
    # Top-k reports: a plain `rank <= k` filter over the window lets Spark
    # push a per-partition group limit below the shuffle, so a report over
    # millions of addresses never sorts them all in one task.
    tops = (
        out.filter(F.col("report").isin(top_names))
        .withColumn("rank", F.row_number().over(by_count))
        .filter(F.col("rank") <= k)
    )
    # The total is a global aggregate over the aggregated rows, so it is one
    # row even for empty input (a grouping set over no rows emits nothing).
    total = out.filter(F.col("report") == "total_logs").agg(
        F.lit("total_logs").alias("report"),
        F.lit(None).cast("string").alias("key"),
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("count"),
    )
    rest = out.filter(~F.col("report").isin(top_names + ["total_logs"])).unionByName(total)
    if not with_rank:
        return rest.unionByName(tops.drop("rank"))
    by_hour = F.row_number().over(
        Window.partitionBy("report").orderBy(F.asc_nulls_first(F.col("key").try_cast("int")))
    )
    rest = rest.withColumn(
        "rank",
        F.when(F.col("report") == "traffic_by_hour", by_hour).otherwise(F.row_number().over(by_count)),
    )
    return rest.unionByName(tops)
