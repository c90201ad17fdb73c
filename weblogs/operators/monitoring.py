"""Keeping watch over services and data: outages, drift between weeks, field profiles and rules for firewalls.

Repeated rows count as often as they occur.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weblogs.functions.columns import event_hour, is_error, route
from weblogs.operators.enrich import match_endpoint_templates

DRIFT_TEXT_FIELDS = [
    "user", "user_role", "department", "ip_address", "method", "endpoint", "status_code", "user_agent", "device", "browser", "referrer",
]
DRIFT_NUMBER_FIELDS = ["response_time", "bytes_sent", "bytes_received"]
RULE_FIELDS = ["user_role", "department", "ip_address", "method", "path", "status_code", "device", "browser", "referrer"]
# Numbers are compared in ranges of this many values, each of which one task can sort.
VALUES_PER_RANGE = 65_536


def find_service_incidents(logs: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Stretches of consecutive hours in which more than half of an API route's requests failed or were slow.

    A request failed if its status starts with 5. It was slow if it took longer
    than the route's `normal_max_ms` and is no error. An hour without requests
    ends an incident. Returns `(path_template, first_hour, last_hour, requests,
    failed, slow)`. Requests without a real timestamp or known route are left out.

    Requests are counted per route and hour first, so only a row an hour is put in order.
    """
    timed = logs.select("endpoint", "status_code", "response_time", event_hour().alias("hour")).filter("hour is not null")
    known = match_endpoint_templates(timed, endpoints).filter("path_template is not null")
    error = F.coalesce(is_error(), F.lit(False))
    hours = known.groupBy("path_template", "hour").agg(
        F.count("*").alias("requests"),
        F.count_if(F.col("status_code").startswith("5")).alias("failed"),
        F.count_if((F.col("response_time") > F.col("normal_max_ms")) & ~error).alias("slow"),
    )
    # Consecutive hours are as far apart as their places in the order, so they share `start`.
    place = F.row_number().over(Window.partitionBy("path_template").orderBy("hour"))
    bad = hours.filter("2 * (failed + slow) > requests").withColumn("start", F.col("hour") - F.make_interval(hours=place))
    return (
        bad.groupBy("path_template", "start")
        .agg(
            F.min("hour").alias("first_hour"),
            F.max("hour").alias("last_hour"),
            *(F.sum(c).alias(c) for c in ("requests", "failed", "slow")),
        )
        .drop("start")
    )


def _entries(rows: DataFrame, fields: list[str], *also: str) -> DataFrame:
    """`(field, value)` for each row and each of `fields`, values as text, with the columns `also`."""
    pairs = F.array(*(F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value")) for f in fields))
    return rows.select(*also, F.inline(pairs))


def detect_log_drift(logs: DataFrame, since: str) -> DataFrame:
    """How far requests from `since` on differ from earlier ones, per field, as `(field, drift, unseen_share)`.

    `since` is compared with the timestamp as text; rows without one are earlier.

    * Text fields: half the summed differences between each value's shares of
      the two sides, and the share of recent rows with a value not seen earlier.
      NULL is a value like any other.
    * Number fields: the largest difference between the two cumulative
      distributions of non-NULL values (the Kolmogorov-Smirnov distance).

    Drift lies between 0 and 1, and is NULL if a side has nothing to compare.

    Values are counted before they are compared. Numbers are summed up range by
    range, then within each range, so no task sorts all values of a field.
    """
    recent = F.coalesce(F.col("timestamp") >= since, F.lit(False))
    sided = logs.withColumn("recent", recent)
    counts = [F.count_if("recent").alias("new"), F.count_if(~F.col("recent")).alias("old")]
    numbers = [F.count_if(F.col(f).isNotNull() & side).alias(f"{f}_{name}") for f in DRIFT_NUMBER_FIELDS for name, side in (("new", F.col("recent")), ("old", ~F.col("recent")))]
    totals = sided.agg(*counts, *numbers).first()

    def share(count: str, side: str, fields: list[str] | None = None) -> Column:
        if fields is None:
            return F.try_divide(count, F.lit(totals[side]))
        total = F.lit(None)
        for f in fields:
            total = F.when(F.col("field") == f, F.lit(totals[f"{f}_{side}"])).otherwise(total)
        return F.try_divide(F.col(count), total)

    text = _entries(sided, DRIFT_TEXT_FIELDS, "recent").groupBy("field", "value").agg(*counts)
    comparable = totals["new"] > 0 and totals["old"] > 0
    text = text.groupBy("field").agg(
        (F.sum(F.abs(share("new", "new") - share("old", "old"))) / 2).alias("drift"),
        F.when(F.lit(comparable), F.sum(F.when(F.col("old") == 0, share("new", "new")).otherwise(0.0))).alias("unseen_share"),
    )
    number = _entries(sided, DRIFT_NUMBER_FIELDS, "recent").filter("value is not null")
    number = number.groupBy("field", F.col("value").cast("bigint").alias("value")).agg(*counts)
    number = number.withColumn("range", F.floor(F.col("value") / VALUES_PER_RANGE))
    in_field = Window.partitionBy("field").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = number.groupBy("field", "range").agg(F.sum("new").alias("new"), F.sum("old").alias("old"))
    ranges = ranges.select("field", "range", *(F.coalesce(F.sum(c).over(in_field), F.lit(0)).alias(f"{c}_before") for c in ("new", "old")))
    in_range = Window.partitionBy("field", "range").orderBy("value")
    summed = number.join(ranges, ["field", "range"]).select("field", *((F.sum(c).over(in_range) + F.col(f"{c}_before")).alias(c) for c in ("new", "old")))
    gap = F.abs(share("new", "new", DRIFT_NUMBER_FIELDS) - share("old", "old", DRIFT_NUMBER_FIELDS))
    number = summed.groupBy("field").agg(F.max(gap).alias("drift"), F.lit(None).cast("double").alias("unseen_share"))
    return _all_fields(logs, DRIFT_TEXT_FIELDS + DRIFT_NUMBER_FIELDS).join(text.unionByName(number), "field", "left")


def _all_fields(logs: DataFrame, fields: list[str]) -> DataFrame:
    return logs.sparkSession.createDataFrame([(f,) for f in fields], "field string")


def profile_log_fields(logs: DataFrame) -> DataFrame:
    """Gaps, variety and dominant value of every column, and how far its presence gives the label away.

    Returns `(field, filled, distinct_values, top_value, top_rows,
    suspicious_if_filled, suspicious_if_missing)`, a row for each column. Of
    equally frequent values the smaller text is the top one. The last two are the
    shares of rows with label 1 among those with and without a value, NULL if
    there are none.

    One scan counts the values of all columns; exact counts of distinct values
    need each value to be shuffled once.
    """
    marked = logs.withColumn("suspicious", F.coalesce(F.col("label") == 1, F.lit(False)))
    counts = _entries(marked, logs.columns, "suspicious").groupBy("field", "value").agg(F.count("*").alias("n"), F.count_if("suspicious").alias("hits"))
    value = F.col("value")
    top = F.min(F.when(value.isNotNull(), F.struct((-F.col("n")).alias("n"), value)))
    found = counts.groupBy("field").agg(
        F.sum(F.when(value.isNotNull(), F.col("n"))).alias("filled"),
        F.count(value).alias("distinct_values"),
        top.alias("top"),
        (F.sum(F.when(value.isNotNull(), F.col("hits"))) / F.sum(F.when(value.isNotNull(), F.col("n")))).alias("suspicious_if_filled"),
        (F.sum(F.when(value.isNull(), F.col("hits"))) / F.sum(F.when(value.isNull(), F.col("n")))).alias("suspicious_if_missing"),
    )
    return _all_fields(logs, logs.columns).join(found, "field", "left").select(
        "field",
        F.coalesce("filled", F.lit(0)).alias("filled"),
        F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"),
        F.col("top.value").alias("top_value"),
        F.coalesce(-F.col("top.n"), F.lit(0)).alias("top_rows"),
        "suspicious_if_filled",
        "suspicious_if_missing",
    )


def _demands(rows: DataFrame, most: int = 3) -> DataFrame:
    """Each choice of one to `most` filled `RULE_FIELDS` of each row, the others NULL."""
    masks = [sum(1 << i for i in c) for n in range(1, most + 1) for c in combinations(range(len(RULE_FIELDS)), n)]
    chosen = rows.withColumn("mask", F.explode(F.array(*map(F.lit, masks))))
    chosen = chosen.withColumns({f: F.when(F.col("mask").bitwiseAND(1 << i) != 0, F.col(f)) for i, f in enumerate(RULE_FIELDS)})
    filled = sum((F.col(f).isNotNull().cast("int") for f in RULE_FIELDS), F.lit(0))
    return chosen.filter(filled == F.bit_count("mask")).drop("mask")


def mine_suspicious_rules(logs: DataFrame, least_percent: int = 1, precision_percent: int = 90) -> DataFrame:
    """Combinations of one to three request properties that almost only suspicious requests have.

    A rule demands a value in some of `RULE_FIELDS`, where `path` has `{id}` for
    numbers. It is good if it meets at least `least_percent` of all suspicious
    requests, and they are at least `precision_percent` of what it meets. Rules
    that only narrow a smaller good one are left out. Returns the demanded values
    (NULL without a demand), `requests`, `hits` and `precision`.

    Every value of a good rule is itself in `least_percent` of the suspicious
    requests. At 1% that leaves at most 100 values a field, which a first pass
    finds. The second pass blanks all others and counts equal requests together
    before any combination is formed.
    """
    requests = logs.withColumn("path", route()).select(*RULE_FIELDS, F.coalesce(F.col("label") == 1, F.lit(False)).alias("suspicious"))
    suspicious = requests.filter("suspicious")
    total = suspicious.count()
    enough = (F.col("hits") > 0) & (100 * F.col("hits") >= least_percent * total)
    common = _entries(suspicious, RULE_FIELDS).filter("value is not null").groupBy("field", "value").agg(F.count("*").alias("hits")).filter(enough)
    values: dict[str, list[str]] = {f: [] for f in RULE_FIELDS}
    for row in common.collect():
        values[row["field"]].append(row["value"])
    alike = requests.withColumns({f: F.when(F.col(f).isin(values[f]), F.col(f)) for f in RULE_FIELDS}).groupBy(*RULE_FIELDS)
    alike = alike.agg(F.count("*").alias("requests"), F.count_if("suspicious").alias("hits"))
    rules = _demands(alike).groupBy(*RULE_FIELDS).agg(F.sum("requests").alias("requests"), F.sum("hits").alias("hits"))
    good = rules.filter(enough & (100 * F.col("hits") >= precision_percent * F.col("requests")))
    good = good.withColumn("rule", F.to_json(F.struct(*RULE_FIELDS)))
    parts = _demands(good.select("rule", *RULE_FIELDS)).select("rule", F.to_json(F.struct(*RULE_FIELDS)).alias("part")).filter("part <> rule")
    wider = parts.join(good.select(F.col("rule").alias("part")), "part", "left_semi")
    return good.join(wider, "rule", "left_anti").select(*RULE_FIELDS, "requests", "hits", (F.col("hits") / F.col("requests")).alias("precision"))
