"""What clients and accounts do over time: attack patterns, sessions and traffic spikes.

The rules read only what a request itself shows, never labels or annotations,
so they also work on fresh logs. Repeated rows count as often as they occur.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weblogs.functions.columns import event_time, is_error

# Paths of the API that the attack patterns watch.
LOGIN_PATH = "/api/v2/auth/login"
CATALOG_PATH = "/api/v2/catalog"
ADMIN_PATH = "/api/v2/admin/"
ADMIN_ROLES = ("admin", "superadmin")


def path_of(endpoint: Column | str = "endpoint") -> Column:
    """The path without its query string."""
    return F.substring_index(endpoint, "?", 1)


def detect_attack_patterns(logs: DataFrame, patterns: DataFrame) -> DataFrame:
    """Addresses whose requests reach the threshold that `patterns` declares.

    Returns `(ip_address, pattern, observed, threshold)`. Observed is, for

    * `password_spray`: different accounts tried at the login path;
    * `bulk_harvest`: catalog requests in the busiest clock minute;
    * `privilege_probe`: requests to admin paths without an admin role;
    * `path_traversal`: requests whose path has a part `..`.

    Requests are first counted per address, pattern and account or minute,
    within each task before anything is shuffled, so one address with a large
    share of the log costs a row per account and minute.
    """
    path = F.col("path")
    catalog = (path == CATALOG_PATH) | path.startswith(CATALOG_PATH + "/")
    probing = path.startswith(ADMIN_PATH) & ~F.coalesce(F.col("user_role").isin(*ADMIN_ROLES), F.lit(False))

    def match(condition: Column, pattern: str, detail: Column | None = None) -> Column:
        detail = F.lit(None).cast("string") if detail is None else detail
        return F.when(condition, F.struct(F.lit(pattern).alias("pattern"), detail.alias("detail")))

    matches = F.array(
        match((path == LOGIN_PATH) & F.col("user").isNotNull(), "password_spray", F.col("user")),
        match(catalog & event_time().isNotNull(), "bulk_harvest", F.substring("timestamp", 1, 16)),
        match(probing, "privilege_probe"),
        match(F.array_contains(F.split(path, "/"), ".."), "path_traversal"),
    )
    watched = logs.filter("ip_address is not null").withColumn("path", path_of())
    found = watched.select("ip_address", F.explode(F.array_compact(matches)).alias("m")).select("ip_address", "m.*")
    counts = found.groupBy("ip_address", "pattern", "detail").agg(F.count("*").alias("n"))
    observed = F.when(F.col("pattern") == "password_spray", F.count("*")).when(F.col("pattern") == "bulk_harvest", F.max("n")).otherwise(F.sum("n"))
    by_address = counts.groupBy("ip_address", "pattern").agg(observed.alias("observed"))
    declared = patterns.select("pattern", "threshold").distinct()
    return by_address.join(declared, "pattern").filter("observed >= threshold").select("ip_address", "pattern", "observed", "threshold")


def account_sessions(logs: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each account's requests as sessions; a pause of more than `gap_minutes` starts a new one.

    Returns `(user, session_start, session_end, requests, errors, addresses)`.
    Requests without an account or a real timestamp are left out.

    Requests are put in order within an account's hour only. That gives a few
    pieces an hour, which are then joined to sessions across hours, so no task
    holds all requests of a busy account.
    """
    gap = F.make_interval(mins=F.lit(gap_minutes))
    times = logs.select("user", event_time().alias("at"), F.substring("timestamp", 1, 13).alias("hour"), "ip_address", is_error().alias("error"))
    seen = (
        times.filter("user is not null and at is not null")
        .groupBy("user", "hour", "at", "ip_address")
        .agg(F.count("*").alias("requests"), F.count_if("error").alias("errors"))
    )
    in_hour = Window.partitionBy("user", "hour").orderBy("at")
    pause = F.col("at") > F.lag("at").over(in_hour) + gap
    numbered = seen.withColumn("starts", F.coalesce(pause.cast("int"), F.lit(0))).withColumn("piece", F.sum("starts").over(in_hour))
    piece = ["user", "hour", "piece"]
    by_address = numbered.groupBy(*piece, "ip_address").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.sum("requests").alias("requests"), F.sum("errors").alias("errors")
    )
    pieces = by_address.groupBy(*piece).agg(F.min("first").alias("from"), F.max("last").alias("to"))
    in_account = Window.partitionBy("user").orderBy("from")
    before = F.lag("to").over(in_account)
    opened = pieces.withColumn("opens", F.when(before.isNull() | (F.col("from") > before + gap), F.col("from")))
    sessions = opened.select(*piece, F.last("opens", ignorenulls=True).over(in_account).alias("session_start"))
    return (
        by_address.join(sessions, piece)
        .groupBy("user", "session_start", "ip_address")
        .agg(F.max("last").alias("last"), F.sum("requests").alias("requests"), F.sum("errors").alias("errors"))
        .groupBy("user", "session_start")
        .agg(
            F.max("last").alias("session_end"),
            F.sum("requests").alias("requests"),
            F.sum("errors").alias("errors"),
            F.count("ip_address").alias("addresses"),
        )
    )


def detect_traffic_spikes(logs: DataFrame, days: int = 7, deviations: int = 3) -> DataFrame:
    """Hours with more requests than the same hour on the `days` days before suggests.

    An hour is a spike if its count exceeds their mean by more than
    `deviations` standard deviations. Returns `(hour_start, requests, expected)`.
    Hours without requests count 0; hours too early to have `days` days before
    them in the log are not judged.

    Each hour's count is handed on to the days after it, so the baseline needs
    no calendar. The comparison is made in whole numbers, without rounding.
    """
    hour = F.to_timestamp_ntz(F.concat(F.substring("timestamp", 1, 13), F.lit(":00:00")))
    counts = logs.filter(event_time().isNotNull()).groupBy(hour.alias("hour")).agg(F.count("*").alias("n"))
    later = F.explode(F.sequence(F.lit(0), F.lit(days))).alias("day")
    handed = counts.select("hour", "n", later).select((F.col("hour") + F.make_interval(days=F.col("day"))).alias("hour_start"), "day", "n")
    earlier, n = F.col("day") > 0, F.col("n").cast("decimal(19,0)")
    judged = handed.groupBy("hour_start").agg(
        F.max(F.when(~earlier, F.col("n"))).alias("requests"),
        F.coalesce(F.sum(F.when(earlier, n)), F.lit(0)).cast("decimal(19,0)").alias("total"),
        F.coalesce(F.sum(F.when(earlier, n * n)), F.lit(0)).cast("decimal(34,0)").alias("squares"),
    )
    first = counts.agg((F.min("hour") + F.make_interval(days=F.lit(days))).alias("first"))
    above = (F.col("requests") * days - F.col("total")).cast("decimal(19,0)")
    spread = F.col("squares") * days - F.col("total") * F.col("total")
    return (
        judged.filter(F.col("requests").isNotNull() & (F.col("hour_start") >= first.scalar()))
        .filter((above > 0) & (above * above > spread * deviations**2))
        .select("hour_start", "requests", (F.col("total") / days).cast("double").alias("expected"))
    )
