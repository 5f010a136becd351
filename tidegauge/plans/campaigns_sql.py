"""DuckDB reference SQL for the ``campaigns`` queries that do not require model fitting."""

from string import ascii_lowercase, ascii_uppercase

from tidegauge.plans.common_sql import CTR, LIKES, LOG_CTES, VIEWS

_HAS_HASHTAG = f"""regexp_matches(
    translate(body, '{ascii_uppercase}', '{ascii_lowercase}'),
    regexp_escape(translate(hashtag, '{ascii_uppercase}', '{ascii_lowercase}')) || '([^a-z0-9_]|$)'
)"""

CAMPAIGN_TOP_POSTS = f"""
WITH {LOG_CTES}, entries AS (
    SELECT campaign_id, posts.post_id, author_id, {LIKES} AS likes, {VIEWS} AS views
    FROM campaigns
    JOIN posts ON make_timestamp(epoch_us(created_at))::DATE BETWEEN start_date AND end_date
    LEFT JOIN feed ON feed.post_id = posts.post_id AND event_date BETWEEN start_date AND end_date
    WHERE hashtag != '' AND {_HAS_HASHTAG}
    GROUP BY ALL
)
SELECT campaign_id, (row_number() OVER (PARTITION BY campaign_id ORDER BY likes DESC, post_id))::INT AS place,
       post_id, author_id, likes, views
FROM entries QUALIFY place <= 3
"""

CONTEST_ENGAGEMENT_REPORT = f"""
WITH {LOG_CTES}, dated AS (
    SELECT *, make_timestamp(epoch_us(created_at))::DATE AS created FROM posts
), written AS (
    SELECT campaign_id, start_date, end_date, post_id, author_id, coalesce({_HAS_HASHTAG}, false) AS is_entry,
           NOT EXISTS (FROM dated past WHERE past.author_id = dated.author_id AND past.created < start_date) AS is_new
    FROM campaigns JOIN dated ON created BETWEEN start_date AND end_date WHERE hashtag != ''
), reactions AS (
    SELECT written.*, feed.user_id AS reader, action,
           feed.user_id != author_id
           AND EXISTS (
               FROM messages m WHERE m.user_id = feed.user_id AND receiver_id = author_id AND m.event_date < start_date
           ) AND EXISTS (
               FROM messages m WHERE m.user_id = author_id AND receiver_id = feed.user_id AND m.event_date < start_date
           ) AS is_friend
    FROM written LEFT JOIN feed ON feed.post_id = written.post_id AND event_date BETWEEN start_date AND end_date
)
SELECT campaign_id, is_entry, count(DISTINCT post_id) AS posts, count(DISTINCT author_id) AS authors,
       count(DISTINCT author_id) FILTER (is_new) AS new_authors, {LIKES} AS likes, {VIEWS} AS views,
       count(DISTINCT reader) FILTER (action = 'view') AS viewers, {CTR} AS ctr,
       count(*) FILTER (is_friend AND action = 'like') AS friend_likes,
       count(*) FILTER (is_friend AND action = 'view') AS friend_views
FROM reactions GROUP BY ALL
"""
