"""What became of landed lines, batch by batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblogs.operators.ingest import matching_records, record_key
from weblogs.schema import LOG_COLUMN_NAMES
from weblogs.session import stored
from weblogs.sources.jsonlines import parse_lines


def batch_load_report(lines: DataFrame, log: DataFrame) -> DataFrame:
    """Per batch, how many lines are blank, bad, stored already, repeated or new.

    A good line is `stored` if its record is in `log`, `repeated` if an earlier
    line held the same record, else `new`. Batches are taken by arrival, then
    by id.

    Equal lines of a batch are counted as one row first. A record's first batch
    is then its smallest one, found by an ordinary aggregate: no lines are
    sorted, and a record delivered over and over costs a row per batch.
    """
    parsed = parse_lines(lines, keep=["batch_id", "received_at", "line"]).drop("line")
    counts = parsed.groupBy("batch_id", "kind", *LOG_COLUMN_NAMES).agg(F.count("*").alias("n"), F.min("received_at").alias("received_at"))
    counts = stored(counts.withColumn("record_key", record_key()), "landed-records")
    arrived = counts.groupBy("batch_id").agg(F.min("received_at").alias("arrived"))

    good = counts.filter(F.col("kind") == "object")
    known = matching_records(good.select(*LOG_COLUMN_NAMES, "record_key").distinct(), log).withColumn("known", F.lit(True))
    same = [good[c].eqNullSafe(known[c]) for c in ["record_key", *LOG_COLUMN_NAMES]]
    fresh = good.join(known, [good["record_key"] == known["record_key"], *same[1:]], "left_anti")
    firsts = fresh.join(arrived, "batch_id").groupBy(*LOG_COLUMN_NAMES).agg(F.min(F.struct("arrived", "batch_id")).alias("first"))
    new = firsts.groupBy(F.col("first.batch_id").alias("batch_id")).agg(F.count("*").alias("new"))
    unknown = fresh.groupBy("batch_id").agg(F.sum("n").alias("unknown"))

    def lines_of(*kinds: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("kind").isin(*kinds), F.col("n"))), F.lit(0))

    totals = counts.groupBy("batch_id").agg(
        F.sum("n").alias("lines"),
        lines_of("blank").alias("blank"),
        lines_of("malformed", "not_object").alias("bad"),
        lines_of("object").alias("good"),
    )
    joined = totals.join(unknown, "batch_id", "left").join(new, "batch_id", "left").fillna(0, ["unknown", "new"])
    return joined.select(
        "batch_id", "lines", "blank", "bad", (F.col("good") - F.col("unknown")).alias("stored"), (F.col("unknown") - F.col("new")).alias("repeated"), "new"
    )
