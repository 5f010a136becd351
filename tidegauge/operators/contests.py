"""Hashtag contests.

An entry is a post that was created during a campaign and contains its hashtag. Only likes and views within the campaign
period count. Post bodies and the feed are read only for that period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, greatest, least, row_number

from tidegauge.functions.clock import event_date
from tidegauge.functions.ratios import ctr
from tidegauge.functions.text import has_hashtag
from tidegauge.operators.events import to_feed_events
from tidegauge.operators.frames import sum_by
from tidegauge.operators.joins import PeriodRegistry
from tidegauge.periods import EPOCH, start_of_day
from tidegauge.session import materialize

_POST_KEY = ["campaign_id", "post_id"]
_ENTRY_GROUP_KEY = ["campaign_id", "is_entry"]


def build_contest_registry(campaigns: DataFrame) -> PeriodRegistry:
    """Build a registry of the campaigns that have a hashtag."""
    return PeriodRegistry.measure(campaigns.where("hashtag != ''"))


def _get_contest_posts(posts: DataFrame, contests: PeriodRegistry) -> DataFrame:
    """Return the posts created during each contest, with an ``is_entry`` flag."""
    period_posts = contests.narrow(posts, "created_at").withColumn(
        "event_date", event_date("created_at")
    )
    is_entry = has_hashtag("body", "hashtag").eqNullSafe(True)
    return contests.match(period_posts).select(
        *_POST_KEY, "author_id", "start_date", is_entry.alias("is_entry")
    )


def _aggregate_reactions(
    feed: DataFrame, contests: PeriodRegistry, *by: str
) -> DataFrame:
    events = to_feed_events(
        contests.narrow(feed).where(
            "action IN ('like', 'view') AND post_id IS NOT NULL"
        )
    )
    return sum_by(
        contests.match_counters(events, ["post_id", *by]),
        [*_POST_KEY, *by],
        ["likes", "views"],
    )


def rank_contest_winners(
    feed: DataFrame, posts: DataFrame, contests: PeriodRegistry, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` most liked entries per contest, breaking ties by the smaller ``post_id``."""
    rank_window = Window.partitionBy("campaign_id").orderBy(desc("likes"), "post_id")
    return (
        _get_contest_posts(posts, contests)
        .where("is_entry")
        .join(_aggregate_reactions(feed, contests), _POST_KEY, "left")
        .fillna(0, ["likes", "views"])
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top_n)
        .select("campaign_id", "place", "post_id", "author_id", "likes", "views")
    )


def _with_user_pair_key(df: DataFrame, other_id_column: str) -> DataFrame:
    return df.withColumns(
        {
            "smaller_id": least("user_id", other_id_column),
            "larger_id": greatest("user_id", other_id_column),
        }
    )


def find_friendships(messages: DataFrame) -> DataFrame:
    """Find pairs of distinct users who have messaged each other. ``friends_since`` is the date of the first reply."""
    first_forward, first_reverse = (
        f"min(if(user_id = {sender}, time, NULL))"
        for sender in ("smaller_id", "larger_id")
    )
    return (
        _with_user_pair_key(messages.where("user_id != receiver_id"), "receiver_id")
        .groupBy("smaller_id", "larger_id")
        .agg(expr(f"{first_forward} AS there"), expr(f"{first_reverse} AS back"))
        .dropna()
        .select(
            "smaller_id",
            "larger_id",
            event_date(greatest("there", "back")).alias("friends_since"),
        )
    )


def compute_contest_engagement(
    feed: DataFrame, messages: DataFrame, posts: DataFrame, contests: PeriodRegistry
) -> DataFrame:
    """Compute author and engagement metrics for each contest's entries and for the other posts from the same period.

    ``new_authors`` had no post before the contest. ``friend_likes`` and ``friend_views`` come from users who exchanged
    messages with the author before the contest, and measure how much engagement is due to the author's existing friends.
    """
    latest_start = start_of_day(
        contests.table.agg(F.max("start_date")).first()[0] or EPOCH.date()
    )
    contest_posts = materialize(_get_contest_posts(posts, contests))

    earlier_posts = posts.where(col("created_at") < latest_start)
    first_post_dates = earlier_posts.groupBy("author_id").agg(
        event_date(F.min("created_at")).alias("debut")
    )
    by_author = (
        contest_posts.groupBy(*_ENTRY_GROUP_KEY, "start_date", "author_id")
        .count()
        .join(first_post_dates, "author_id", "left")
    )
    authors = by_author.groupBy(*_ENTRY_GROUP_KEY).agg(
        F.sum("count").alias("posts"),
        count("author_id").alias("authors"),
        expr(
            "count_if(author_id IS NOT NULL AND (debut < start_date) IS NOT TRUE) AS new_authors"
        ),
    )

    reactions = _with_user_pair_key(
        _aggregate_reactions(feed, contests, "user_id").join(contest_posts, _POST_KEY),
        "author_id",
    )
    friendships = find_friendships(messages.where(col("time") < latest_start))
    friend_counters = {
        f"friend_{name}": expr(f"if(friends_since < start_date, {name}, 0)")
        for name in ("likes", "views")
    }
    counts = ["likes", "views", *friend_counters]
    attributed = reactions.join(
        friendships, ["smaller_id", "larger_id"], "left"
    ).withColumns(friend_counters)
    by_user = sum_by(attributed, [*_ENTRY_GROUP_KEY, "user_id"], counts).withColumn(
        "viewers", expr("bigint(views > 0)")
    )
    report = authors.join(
        sum_by(by_user, _ENTRY_GROUP_KEY, [*counts, "viewers"]),
        _ENTRY_GROUP_KEY,
        "left",
    ).fillna(0, [*counts, "viewers"])
    return report.select(
        *authors.columns,
        "likes",
        "views",
        "viewers",
        ctr().alias("ctr"),
        *friend_counters,
    )
