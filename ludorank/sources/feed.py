"""The delimited rating feed: ``account::game_id::rating::epoch_seconds`` lines.

A line is well formed when it has exactly four '::'-separated fields, the
first two ASCII digit strings within 32-bit range, the third a decimal from
0 to 10 inclusive, the fourth a digit string of epoch seconds up to the end of
the year 9999, and nothing else: no spaces, no trailing carriage return. The pattern ends with ``\\z``
because Java's ``$`` would also match before a final line terminator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEED_LINE = r"^([0-9]+)::([0-9]+)::([0-9]+(?:\.[0-9]+)?)::([0-9]+)\z"
LAST_SECOND = 253_402_300_799  # 9999-12-31T23:59:59Z, the last one a timestamp column can show
PARSED_COLUMNS = ["feed_seq", "received_at", "account_id", "game_id", "rating", "event_time"]


def _field(i: int) -> Column:
    return F.regexp_extract(F.col("line"), FEED_LINE, i)


def with_parsed_line(feed: DataFrame) -> DataFrame:
    """Add account_id, game_id, rating, event_time and a well_formed flag to feed rows."""
    shaped = F.coalesce(F.col("line").rlike(FEED_LINE), F.lit(False))
    account = F.when(shaped, _field(1).try_cast("int"))
    game = F.when(shaped, _field(2).try_cast("int"))
    rating = F.when(shaped, _field(3).try_cast("double"))
    seconds = F.when(shaped, _field(4).try_cast("bigint"))
    parsed = (feed.withColumn("account_id", account).withColumn("game_id", game)
              .withColumn("rating", rating).withColumn("_secs", seconds))
    ok = (shaped & F.col("account_id").isNotNull() & F.col("game_id").isNotNull()
          & F.col("rating").between(0.0, 10.0) & (F.col("_secs") <= LAST_SECOND))
    return (parsed.withColumn("well_formed", F.coalesce(ok, F.lit(False)))
            .withColumn("event_time", F.when(F.col("well_formed"), F.timestamp_seconds("_secs")))
            .drop("_secs"))


def parse_rating_lines(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(well-formed rows as typed ratings, malformed deliveries) of a feed table."""
    parsed = with_parsed_line(feed)
    good = parsed.where(F.col("well_formed")).select(*PARSED_COLUMNS)
    bad = parsed.where(~F.col("well_formed")).select("feed_seq", "received_at", "line")
    return good, bad


def read_delimited_ratings(spark, path: str, sep: str = "::") -> DataFrame:
    """Read text files of ``user<sep>item<sep>rating<sep>seconds`` lines as typed columns."""
    return (spark.read.schema("user_id int, item_id int, rating float, timestamp bigint")
            .option("sep", sep).option("mode", "PERMISSIVE").csv(path))
