"""Lookup joins that attach account, endpoint-template and attack-pattern attributes.

The lookups are many-to-one and every log row is kept, so these are left
joins. Spark broadcasts a lookup whose size is below its broadcast threshold; a
larger one takes a shuffle join, where adaptive execution splits the hot keys (a
monitoring account or the health path can hold a large share of all rows).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weblogs.functions.columns import hour_of_day, is_error


def enrich_with_users(logs: DataFrame, users: DataFrame) -> DataFrame:
    """Attach the account's current role, department and service flag.

    Names match exactly (case and spaces matter). The role and department
    written in the log are replaced by the lookup's; unknown or NULL users keep
    the row with NULL attributes.
    """
    lookup = users.select(
        F.col("user").alias("_u"),
        F.col("user_role").alias("_role"),
        F.col("department").alias("_dept"),
        F.col("is_service").alias("_svc"),
    )
    joined = logs.join(lookup, F.col("user") == F.col("_u"), "left")
    return (
        joined.drop("user_role", "department", "is_service", "_u")
        .withColumnRenamed("_role", "user_role")
        .withColumnRenamed("_dept", "department")
        .withColumnRenamed("_svc", "is_service")
    )


def requests_by_department(logs: DataFrame, users: DataFrame) -> DataFrame:
    """Rows per department of the requesting account, taken from the user lookup."""
    per_user = logs.groupBy("user").agg(F.count(F.lit(1)).alias("requests"))
    return (
        enrich_with_users(per_user, users)
        .groupBy("department")
        .agg(F.sum("requests").alias("count"))
        .orderBy(F.desc("count"), F.asc_nulls_last("department"))
    )


def request_path(endpoint: Column | str = "endpoint") -> Column:
    """The literal path of a request: the endpoint cut before its first `?`."""
    e = F.col(endpoint) if isinstance(endpoint, str) else endpoint
    return F.substring_index(e, "?", 1)


def _shape_key(path: Column) -> Column:
    # Every run of ASCII digits becomes one `#`, so all paths one template can
    # match share a key, and the equi-join finds the candidates by hash.
    return F.regexp_replace(path, "[0-9]+", "#")


def _digit_runs(path: Column) -> Column:
    # A `*` of the path itself is no digit; only markers become one.
    marked = F.replace(F.replace(path, F.lit("*"), F.lit("/")), F.lit("{id}"), F.lit("*"))
    return F.regexp_extract_all(marked, F.lit("[0-9*]+"), F.lit(0))


def templates_lookup(endpoints: DataFrame) -> DataFrame:
    """Path templates with their join key and their runs of digits, in which `*` stands for `{id}`."""
    t = F.col("path_template")
    return endpoints.select(
        t.alias("_template"),
        _shape_key(F.replace(t, F.lit("{id}"), F.lit("0"))).alias("_tkey"),
        _digit_runs(t).alias("_truns"),
        F.col("method").alias("template_method"),
        "normal_min_ms",
        "normal_max_ms",
    )


def _same_run(run: Column, wanted: Column) -> Column:
    # A run that is part marker, part literal digits, is rare; only that one takes a pattern.
    mixed = F.call_function("like", run, F.replace(wanted, F.lit("*"), F.lit("_%")))
    return (wanted == "*") | (wanted == run) | (F.contains(wanted, F.lit("*")) & mixed)


def match_endpoint_templates(logs: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Add `path_template`, `template_method`, `normal_min_ms` and `normal_max_ms`.

    A path matches a template when, cut before its first `?`, it equals the
    template with each `{id}` replaced by digits; case matters. The join is
    an equi-join on the path with its runs of digits blanked out, so no row is
    ever paired with every template; the runs are then compared one by one.
    Rows with no matching template, or a NULL endpoint, get NULLs.
    """
    path = request_path("endpoint")
    with_key = logs.withColumn("_pkey", _shape_key(path)).withColumn("_pruns", _digit_runs(path))
    same_runs = F.forall(F.arrays_zip("_pruns", "_truns"), lambda r: _same_run(r["_pruns"], r["_truns"]))
    joined = with_key.join(templates_lookup(endpoints), (F.col("_pkey") == F.col("_tkey")) & same_runs, "left")
    return joined.withColumnRenamed("_template", "path_template").drop("_pkey", "_pruns", "_tkey", "_truns")


def enrich_with_pattern_actions(logs: DataFrame, patterns: DataFrame) -> DataFrame:
    """Attach each annotated row's attack-pattern action phrase and declared threshold."""
    lookup = patterns.select(F.col("pattern").alias("_p"), "action", "threshold")
    joined = logs.join(
        lookup, F.col("suspicious_pattern") == F.col("_p"), "left"
    )
    return joined.drop("_p")


def error_frequency_by_endpoint_template(logs: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Error rows per (path template, status code); unmatched paths form the NULL template."""
    errors = logs.select("endpoint", "status_code").filter(is_error())
    return (
        match_endpoint_templates(errors, endpoints)
        .groupBy("path_template", "status_code")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc_nulls_last("path_template"), "status_code")
    )


def response_time_stats_by_endpoint_template(logs: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Per path template: requests, and average (two decimals, half to even), min and max latency."""
    return (
        match_endpoint_templates(logs.select("endpoint", "response_time"), endpoints)
        .groupBy("path_template")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.bround(F.avg("response_time"), 2).alias("avg"),
            F.min("response_time").alias("min"),
            F.max("response_time").alias("max"),
        )
        .orderBy(F.desc("requests"), F.asc_nulls_last("path_template"))
    )


def slow_requests_by_endpoint_template(logs: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Per path template: requests, those slower than the template's usual maximum, and their share.

    A request is slow when its response time exceeds the template's
    `normal_max_ms`; rows with no template or no response time are never
    slow. The NULL template collects unmatched paths.
    """
    matched = match_endpoint_templates(logs.select("endpoint", "response_time"), endpoints)
    slow = F.coalesce(F.col("response_time") > F.col("normal_max_ms"), F.lit(False))
    return (
        matched.groupBy("path_template")
        .agg(F.count(F.lit(1)).alias("requests"), F.count_if(slow).alias("slow_requests"))
        .withColumn("slow_share", F.bround(F.col("slow_requests") / F.col("requests"), 4))
        .orderBy(F.desc("slow_requests"), F.asc_nulls_last("path_template"))
    )


def suspicious_share_by_user(logs: DataFrame, users: DataFrame) -> DataFrame:
    """Per account name: its current role, requests, requests labelled suspicious and their share.

    Names compare exactly; unknown names keep a NULL role and NULL names form
    their own group.
    """
    per_user = logs.groupBy("user").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("label") == 1).alias("suspicious")
    )
    roles = users.select(F.col("user").alias("_u"), F.col("user_role"))
    joined = per_user.join(roles, F.col("user") == F.col("_u"), "left")
    return (
        joined.select(
            "user",
            "user_role",
            "requests",
            "suspicious",
            F.bround(F.col("suspicious") / F.col("requests"), 4).alias("suspicious_share"),
        )
        .orderBy(F.desc("suspicious_share"), F.desc("requests"), F.asc_nulls_last("user"))
    )


def requests_by_endpoint_template_and_hour(logs: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Requests per (path template, hour of day), to find peaks per API route.

    Unmatched paths form the NULL template and malformed timestamps the NULL hour.
    """
    matched = match_endpoint_templates(
        logs.select("endpoint", hour_of_day("timestamp").alias("hour")), endpoints
    )
    return (
        matched.groupBy("path_template", "hour")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.asc_nulls_last("path_template"), F.asc_nulls_first("hour"))
    )
