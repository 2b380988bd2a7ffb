"""Find what the jobs lost and make good for it: unpublished posts and wrong published totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashtide.functions.columns import count_json
from hashtide.operators.changelog import latest_counts, reconcile
from hashtide.operators.counts import windowed_counts
from hashtide.operators.messages import decoded_records
from hashtide.schemas import HOUR_MS

# Archived rows that agree in these are copies of one message.
POSITION = ["topic", "partition", "offset"]


def publish_loss_audit(published: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Status ids that the topic holds more or less often than ingest publishes them.

    ``published`` is the output of the ingest job for all landed statuses.
    Returns ``id``, ``expected`` and ``published`` (0 where absent), only where
    they differ. Copies of an archived message count once; a producer's retry is
    a message of its own. Both sides are summed per id before they meet.
    """
    expected = published.groupBy("id").agg(F.count(F.lit(1)).alias("expected"))
    messages = decoded_records(envelopes, *POSITION, fields=("id",)).select(*POSITION, "id").dropDuplicates(POSITION)
    found = messages.groupBy("id").agg(F.count(F.lit(1)).alias("published"))
    zero = F.lit(0).cast("bigint")
    both = expected.join(found, "id", "full_outer").select(
        "id", F.coalesce("expected", zero).alias("expected"), F.coalesce("published", zero).alias("published")
    )
    return both.where("expected <> published")


def corrected_counts(envelopes: DataFrame, count_messages: DataFrame) -> DataFrame:
    """A correct total for every (window, hashtag) whose latest published one is wrong.

    The true total counts late posts too, and 0 withdraws a window in which
    nothing occurred. ``key`` and ``value`` form the count message to send. Once
    these follow the old messages, consumers hold the true totals everywhere.
    """
    records = decoded_records(envelopes, *POSITION, fields=("dt", "hashtags")).select(*POSITION, "dt", "hashtags").dropDuplicates(POSITION)
    true = windowed_counts(records.select("dt", F.explode("hashtags").alias("hashtag")), HOUR_MS)
    wrong = reconcile(latest_counts(count_messages), true).where("diff <> 0")
    end = F.col("window_start") + F.expr("INTERVAL 1 HOUR")
    rows = wrong.select(
        "window_start", end.alias("window_end"), "hashtag", F.coalesce("recomputed", F.lit(0).cast("bigint")).alias("count")
    )
    return rows.withColumns({"key": F.col("hashtag"), "value": count_json("hashtag", "window_start", "window_end", "count")})
