"""Jobs over a data folder's rating feed, batch and streaming.

The streaming jobs run their streams with an available-now trigger over the
feed as it stands, then return the resulting table; run continuously, the
same queries keep those tables current. Checkpoints and outputs live under
the shared checkpoint folder, so a rerun of a stopped stream resumes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludorank.operators.training import train_als
from ludorank.operators.profiling import weekly_rating_drift
from ludorank.session import input_version, join_path, scratch_path
from ludorank.sources.feed import parse_rating_lines
from ludorank.sources.tables import read_table, table_path
from ludorank.streaming import feed as fs
from ludorank.streaming.incremental import IncrementalFactors, start_incremental_updates

DELAY_BANDS = [("under_1m", None, 60), ("1m_to_1h", 60, 3600), ("1h_to_1d", 3600, 86400),
               ("over_1d", 86400, None)]

# ---------------------------------------------------------------- results stated in SQL
PARSED_FEED_CTE = r"""
WITH shaped AS (
  SELECT feed_seq, received_at, line,
         regexp_extract(line, '^([0-9]+)::([0-9]+)::([0-9]+(\.[0-9]+)?)::([0-9]+)$', ['a', 'g', 'r', 'f', 's']) AS m,
         regexp_full_match(line, '([0-9]+)::([0-9]+)::([0-9]+(\.[0-9]+)?)::([0-9]+)') AS ok
  FROM rating_feed
), parsed AS (
  SELECT feed_seq, received_at, line,
         TRY_CAST(m.a AS INTEGER) AS account_id, TRY_CAST(m.g AS INTEGER) AS game_id,
         TRY_CAST(m.r AS DOUBLE) AS rating, TRY_CAST(m.s AS BIGINT) AS secs
  FROM shaped WHERE ok
), good AS (
  SELECT feed_seq, received_at, account_id, game_id, rating, to_timestamp(secs) AS event_time, secs, line
  FROM parsed
  WHERE account_id IS NOT NULL AND game_id IS NOT NULL AND rating BETWEEN 0 AND 10 AND secs IS NOT NULL
), ingested AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line ORDER BY feed_seq) AS rn FROM good) WHERE rn = 1
)
"""
PARSE_RATING_LINES_SQL = PARSED_FEED_CTE + \
    "SELECT feed_seq, received_at, account_id, game_id, rating, event_time FROM good"
STREAM_INGEST_SQL = PARSED_FEED_CTE + \
    "SELECT feed_seq, received_at, account_id, game_id, rating, event_time FROM ingested"
STREAM_LATEST_SQL = PARSED_FEED_CTE + """
SELECT account_id, game_id, arg_max(rating, (epoch_us(event_time), -feed_seq)) AS rating,
       max(event_time) AS event_time, count(*) AS updates
FROM ingested GROUP BY account_id, game_id"""
STREAM_DAILY_SQL = PARSED_FEED_CTE + """
SELECT game_id, DATE '1970-01-01' + CAST(floor(secs / 86400) AS INTEGER) AS day,
       count(*) AS ratings, avg(rating) AS mean_rating
FROM ingested GROUP BY 1, 2"""
STREAM_ACTIVITY_SQL = PARSED_FEED_CTE + """
SELECT account_id, count(*) AS ratings, count(DISTINCT game_id) AS games,
       min(event_time) AS first_event, max(event_time) AS last_event
FROM ingested GROUP BY account_id"""
LATE_FEED_SQL = PARSED_FEED_CTE + """
, d AS (SELECT CAST(floor((epoch_us(received_at) - secs * 1000000) / 1000000.0) AS BIGINT) AS delay FROM ingested),
b AS (SELECT CASE WHEN delay < 60 THEN 'under_1m' WHEN delay < 3600 THEN '1m_to_1h'
                  WHEN delay < 86400 THEN '1h_to_1d' ELSE 'over_1d' END AS band, delay FROM d),
bands AS (SELECT * FROM (VALUES ('under_1m'), ('1m_to_1h'), ('1h_to_1d'), ('over_1d')) t(band))
SELECT bands.band, count(b.delay) AS lines, max(b.delay) AS max_delay_seconds
FROM bands LEFT JOIN b USING (band) GROUP BY bands.band"""


# ---------------------------------------------------------------- ingest, once per folder
_INGESTED: dict = {}


def _feed_path(data_dir: str) -> str:
    return table_path(data_dir, "rating_feed")


def ingest(spark: SparkSession, data_dir: str) -> str:
    """Run the ingest streams over the feed; return the output root (ratings, quarantine)."""
    key = (spark.sparkContext.applicationId, data_dir, input_version(spark, _feed_path(data_dir)))
    if key not in _INGESTED:
        root = scratch_path(spark, "feed")
        queries = fs.start_ingest(fs.read_feed_stream(spark, _feed_path(data_dir)),
                                  join_path(root, "out"), join_path(root, "checkpoints"))
        fs.run_to_end(queries)
        _INGESTED[key] = join_path(root, "out")
    return _INGESTED[key]


def _ingested_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return fs.ingested_ratings(spark, ingest(spark, data_dir))


def _run_keyed(spark: SparkSession, data_dir: str, start, name: str) -> str:
    root = scratch_path(spark, name)
    deliveries = fs.read_feed_stream(spark, _feed_path(data_dir))
    started = start(deliveries, join_path(root, "table"), join_path(root, "checkpoint"))
    fs.run_to_end(started if isinstance(started, list) else [started])
    return join_path(root, "table")


# ---------------------------------------------------------------- jobs
def parse_rating_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every well-formed delivery, typed; malformed lines written to a quarantine table."""
    good, bad = parse_rating_lines(read_table(spark, data_dir, "rating_feed"))
    bad.write.mode("errorifexists").parquet(scratch_path(spark, "feed-quarantine"))
    return good


def stream_ingest_rating_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct well-formed lines from their first delivery, as the ingest stream stores them."""
    return _ingested_rows(spark, data_dir)


def stream_latest_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest rating per (account, game) by event time, kept current by a stream."""
    return fs.latest_ratings(spark, _run_keyed(spark, data_dir, fs.start_latest_ratings, "latest"))


def stream_game_daily_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean rating per game and UTC event day, late lines included."""
    return fs.game_daily_ratings(spark, _run_keyed(spark, data_dir, fs.start_game_daily, "daily"))


def stream_account_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: ratings, distinct games, first and last event time."""
    return fs.account_activity(spark, _run_keyed(spark, data_dir, fs.start_account_pairs, "activity"))


def late_feed_report(ingested: DataFrame) -> DataFrame:
    """Lines and largest whole-second delay per arrival-delay band; every band appears."""
    delay = F.floor((F.unix_micros("received_at") - F.unix_micros("event_time")) / F.lit(1_000_000))
    band = F.lit("over_1d")
    for name, _, hi in reversed(DELAY_BANDS[:-1]):
        band = F.when(F.col("delay") < hi, F.lit(name)).otherwise(band)
    per = (ingested.select(delay.cast("bigint").alias("delay")).withColumn("band", band)
           .groupBy("band").agg(F.count(F.lit(1)).alias("lines"), F.max("delay").alias("max_delay_seconds")))
    spark = ingested.sparkSession
    names = spark.createDataFrame([(b[0],) for b in DELAY_BANDS], "band string")
    return (names.join(F.broadcast(per), "band", "left")
            .select("band", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                    "max_delay_seconds"))


def late_feed_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines per arrival-delay band, to size a lateness allowance."""
    return late_feed_report(_ingested_rows(spark, data_dir))


def train_on_feed_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-10 ALS on the latest rating per (account, game); returns its vectors."""
    latest = stream_latest_ratings_job(spark, data_dir)
    triples = latest.select(F.col("account_id").alias("user_id"), "game_id", "rating")
    model = train_als(triples)
    model.save(scratch_path(spark, "feed-model"))
    return model.factor_rows()


def stream_incremental_model_update_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into incrementally updated factors; return the current vectors."""
    root = scratch_path(spark, "incremental")
    factors = IncrementalFactors(join_path(root, "model"))
    deliveries = fs.read_feed_stream(spark, _feed_path(data_dir))
    fs.run_to_end([start_incremental_updates(deliveries, factors, join_path(root, "checkpoint"))])
    return factors.model(spark).factor_rows()


def game_weekly_rating_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly mean rating of each game in the feed and its change from the week before."""
    return weekly_rating_drift(_ingested_rows(spark, data_dir))
