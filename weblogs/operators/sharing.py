"""A copy of the logs without personal data, for other teams to analyse and train on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weblogs.functions.columns import route

# Free text that may hold anything about a person.
DROPPED = ["user_agent", "malicious_payload"]
_ADDRESS = r"^(?:[0-9]{1,3}\.){3}[0-9]{1,3}\z"


def pseudonymize(logs: DataFrame, secret: str) -> DataFrame:
    """`logs` without user agents and payloads, and with pseudonyms for accounts and request ids.

    A pseudonym is the SHA-256 of `secret` and the value, so equal accounts keep
    equal pseudonyms and counts stay the same. IPv4 addresses lose their last
    group and other addresses are removed. Paths keep `{id}` for numbers, and
    paths and referrers lose what follows a `?`. NULL stays NULL.

    The secret is read as data at run time. A constant in the query would show up
    in Spark's plans and event logs.
    """
    key = logs.sparkSession.createDataFrame([(secret,)], "secret string").select("secret")

    def pseudonym(name: str) -> Column:
        return F.sha2(F.concat(key.scalar(), F.col(name)), 256)

    return logs.drop(*DROPPED).withColumns(
        {
            "request_id": pseudonym("request_id"),
            "user": pseudonym("user"),
            "ip_address": F.when(F.col("ip_address").rlike(_ADDRESS), F.regexp_replace("ip_address", r"[0-9]+\z", "0")),
            "endpoint": route(),
            "referrer": F.substring_index("referrer", "?", 1),
        }
    )
