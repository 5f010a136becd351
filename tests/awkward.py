"""Small synthetic test tables covering the edge cases that the schemas allow.

The data is skewed: one user accounts for a third of the feed and one account receives a third of the messages.
Timestamps tie and fall on boundaries, every nullable column has nulls, and some rows are outside the reporting calendar.
"""

from __future__ import annotations

import random
from datetime import date, timedelta
from pathlib import Path

from tests.support import parse_utc, feed_row, message_row, write_logs, write_table
from tidegauge.sources import schemas

HOT_USER, SUPPORT = 100, 200
USER_IDS = [-(2**63), -5, 0, 2**63 - 1, *range(7_000_000_000, 7_000_000_110)]
EMPTY_DAYS = {date(2023, 6, 12), date(2023, 7, 16), date(2023, 7, 26)}
ATTRIBUTES = {
    "gender": [0, 1, 0, 1, None],
    "age": [18, 25, 25, 40, -1, 200, None],
    "os": ["Android", "iOS", "Android", "iOS", "iOS ", "", "unknown", None],
    "exp_group": [0, 1, 2, 3, 1, 2, 3, None],
    "source": ["ads", "organic", "ads", "organic", "Ads", "unknown", "", None],
    "country": ["Norland", "Norland", "Норланд", "unknown", "", None],
    "city": ["Ash", "Birch", "birch", "～", "\U0001f3d9", "a/b=c", None],
}
DELAYS = [0, 1, 2, 3, 5, 30, 3_600, 3_601, 40_000, 300_000, -2]
BOUNDARY_TIMESTAMPS = [
    "2023-05-30 10:00:00",
    "2023-06-02 23:59:59",
    "2023-06-03 00:00:00",
    "2023-07-06 23:59:59",
    "2023-07-07 00:00:00",
    "2023-07-15 00:00:00",
    "2023-07-24 00:00:00",
    "2023-07-29 23:59:59",
    "2023-07-30 00:00:00",
    "2023-07-30 17:59:59",
    "2023-07-30 18:00:00",
    "2023-07-30 18:07:00",
    "2023-07-30 19:00:00",
]

VALID_FIELDS = [
    "7",
    "9",
    "view",
    "2023-07-23 10:00:00",
    "1",
    "30",
    "iOS",
    "2",
    "ads",
    "Norland",
    "Ash",
]
# (field index, replacement value) pairs; most values are deliberately malformed.
FIELD_VARIANTS = [
    *(
        (0, text)
        for text in ["user_id", r"\N", "", "+7", " 7", "7\n", "7.0", "-0", "007", "٧"]
    ),
    *((0, str(number)) for number in [2**63, -(2**63)]),
    *(
        (5, text)
        for text in [r"\N", "-", "1e3", str(2**31), str(2**31 - 1), "0" * 30 + "1"]
    ),
    *(
        (3, f"2023-07-23 {text}")
        for text in [
            "24:00:00",
            "10:60:00",
            "10:00:60",
            "1:00:00",
            "10:00:00Z",
            "10:00:00\n",
        ]
    ),
    *(
        (3, f"{text} 00:00:00")
        for text in [
            "2023-02-29",
            "2024-02-29",
            "1969-12-31",
            "1970-01-01",
            "2023-13-01",
        ]
    ),
    (3, r"\N"),
    (3, "2023-07-23T10:00:00"),
    (3, "2023-03-12 02:30:00"),
    (2, ""),
    (2, r"\n"),
    (10, ' "Ash" '),
    (10, ""),
]


def _generate_logs(rng: random.Random) -> tuple[list[dict], list[dict]]:
    user_profiles = {
        user: {name: rng.choice(values) for name, values in ATTRIBUTES.items()}
        for user in USER_IDS
    }
    signup_day_offsets = {
        user: rng.choice([0, 0, 0, 40, rng.randrange(58)]) for user in USER_IDS
    }

    def sample_attributes(user: int, names: list[str]) -> dict:
        use_profile = user in user_profiles and rng.random() < 0.85
        return {
            name: (
                user_profiles[user][name]
                if use_profile
                else rng.choice(ATTRIBUTES[name])
            )
            for name in names
        }

    event_times = [parse_utc(boundary) for boundary in BOUNDARY_TIMESTAMPS]
    for day in range(58):
        day_start = parse_utc("2023-06-03") + timedelta(days=day)
        if day_start.date() not in EMPTY_DAYS:
            event_times += [
                day_start + timedelta(minutes=5 * rng.randrange(216))
                for _ in range(120 if day > 55 else 14)
            ]
    feed, messages = [], []
    for event_time in event_times:
        eligible_users = [
            user
            for user in USER_IDS
            if signup_day_offsets[user]
            <= max(0, (event_time - parse_utc("2023-06-03")).days)
        ]
        for user in [HOT_USER, *rng.sample(eligible_users, 2)]:
            for _ in range(rng.randint(1, 5)):
                action = rng.choices(
                    ["view", "like", "LIKE", "", None], [12, 5, 1, 1, 1]
                )[0]
                post_id = rng.choice([None, *range(40)])
                delay = rng.choice(DELAYS)
                row = feed_row(
                    user,
                    event_time,
                    action,
                    delay,
                    post_id=post_id,
                    **sample_attributes(user, list(ATTRIBUTES)),
                )
                feed += [row] * rng.choice([1] * 9 + [2])
            for _ in range(rng.randint(0, 2)):
                receiver = rng.choice(
                    [SUPPORT, SUPPORT, None, user, *rng.sample(eligible_users, 2)]
                )
                profile = sample_attributes(user, ["gender", "age", "os"])
                sender = rng.choice([user, user, 300])
                messages.append(
                    message_row(
                        sender, receiver, event_time, rng.choice(DELAYS), **profile
                    )
                )
    feed.append(
        feed_row(400, "2023-07-30 09:00:00", country="Latecomer", city="Newtown")
    )
    feed.append(feed_row(401, "2023-05-01 09:00:00", source="beta"))
    feed += [
        feed_row(user, "2023-06-20 09:00:00", "like", exp_group=5)
        for user in (402, 403)
    ]
    feed += [
        feed_row(user, "2023-06-20 09:00:00", "view", exp_group=6 + user % 2)
        for user in range(404, 410)
    ]
    rng.shuffle(feed)
    return feed, messages


def _generate_export_lines() -> list[str | None]:
    valid_line = "\t".join(VALID_FIELDS)
    variants = [
        "\t".join([*VALID_FIELDS[:index], text, *VALID_FIELDS[index + 1 :]])
        for index, text in FIELD_VARIANTS
    ]
    return [
        valid_line,
        valid_line,
        None,
        "",
        " ",
        "\t" * 10,
        valid_line + "\t",
        valid_line[:20],
        valid_line + valid_line,
        *variants,
    ]


def write_edge_case_tables(folder: Path) -> None:
    """Write all edge-case tables to ``folder``."""
    rng = random.Random(7)
    parse_date = date.fromisoformat
    write_logs(folder, *_generate_logs(rng))
    bodies = [
        "#Quiz",
        "x#QUIZ!",
        "#quizz",
        "#quiz_ #quiz",
        "#quizé",
        "#c++",
        "#cc",
        "#É\\E",
        "#é\\E",
        "",
        None,
    ]
    bodies.append("word " * 7_000 + "\n#quiz")
    posts = [
        (
            post_id,
            rng.choice([None, *USER_IDS[:3]]),
            parse_utc("2023-07-13 23:00:00") + timedelta(hours=post_id),
            body,
        )
        for post_id, body in enumerate(bodies * 4)
    ]
    write_table(folder / "posts.parquet", posts, schemas.POSTS)
    lines = [
        (line_number, f"part {line_number % 2}.tsv", line)
        for line_number, line in enumerate(_generate_export_lines())
    ]
    write_table(folder / "feed_export.parquet", lines, schemas.EXPORT_LINES)
    history = [
        (
            parse_date(slice_date),
            dimension,
            value,
            *(rng.randrange(2) for _ in range(6)),
        )
        for slice_date, n_copies in [
            ("2023-05-20", 1),
            ("2023-05-21", 3),
            ("2023-07-28", 2),
        ]
        for dimension, value in [("os", ""), ("os", "gone"), ("age", "25")]
        for _ in range(n_copies)
    ]
    write_table(folder / "slice_history.parquet", history, schemas.SLICES)
    experiments = [
        (1, parse_date("2023-06-30"), parse_date("2023-07-06"), 1, 2),
        (2, parse_date("2023-05-01"), parse_date("9999-12-31"), 3, 0),
        (3, parse_date("2023-07-01"), parse_date("2023-07-20"), 2, 2),
        (4, parse_date("2023-07-20"), parse_date("2023-07-01"), 1, 2),
        (5, parse_date("2023-07-16"), parse_date("2023-07-16"), 1, 2),
        (6, parse_date("2023-06-15"), parse_date("2023-06-25"), 5, 1),
        (7, parse_date("2023-06-15"), parse_date("2023-06-25"), 6, 7),
        (8, parse_date("2023-06-15"), parse_date("2023-06-25"), 1, 9),
        (2**40, parse_date("2024-01-01"), parse_date("2024-01-07"), 0, 1),
    ]
    write_table(folder / "experiments.parquet", experiments, schemas.EXPERIMENTS)
    campaigns = [
        (
            1,
            parse_date("2023-06-03"),
            parse_date("2023-07-14"),
            parse_date("2023-07-20"),
            "#qUiz",
        ),
        (
            2,
            parse_date("2023-07-12"),
            parse_date("2023-07-14"),
            parse_date("2023-07-14"),
            "#c++",
        ),
        (
            3,
            parse_date("2023-07-20"),
            parse_date("2023-07-13"),
            parse_date("2023-07-30"),
            "#É\\E",
        ),
        (
            4,
            parse_date("2023-06-10"),
            parse_date("2023-07-15"),
            parse_date("2023-07-14"),
            "#quiz",
        ),
        (
            5,
            parse_date("2023-06-10"),
            parse_date("2023-07-10"),
            parse_date("2023-08-20"),
            "",
        ),
        (
            6,
            parse_date("2023-06-10"),
            parse_date("2023-09-01"),
            parse_date("2023-09-07"),
            None,
        ),
    ]
    write_table(folder / "campaigns.parquet", campaigns, schemas.CAMPAIGNS)
    countries = [
        (1, " norland"),
        (1, "Norland"),
        (1, "nowhere"),
        (2, "Норланд"),
        (99, "Norland"),
    ]
    write_table(
        folder / "campaign_countries.parquet", countries, schemas.CAMPAIGN_COUNTRIES
    )
