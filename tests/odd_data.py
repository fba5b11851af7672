"""A small synthetic dataset in which nearly every row is an edge case.

Timestamps fall on or near bucket and day boundaries, with frequent ties. IDs reach the limits of
their type, every nullable column has nulls, and strings differ by case, padding and code point
order.
"""

from datetime import datetime, timedelta
from random import Random

from tests.builders import (
    make_assignment,
    to_datetime,
    day,
    make_experiment,
    make_export_line,
    make_message,
    make_profile,
    view,
)

USER_IDS = [-(2**63), -7, 0, *range(1, 40), 2**63 - 1]

_ATTRIBUTE_VALUES = {
    "gender": [0, 1, None, -1],
    "age": [20, 31, None, 1000],
    "country": ["Aland", "Borea", None, ""],
    "city": ["Aton", None, "aton", 'St. "B", upon Sea', "Ａ", "\U0001f600"],
    "os": ["iOS", "Android", "Android", "iOS", None, "ios", "Android ", "", "null"],
    "source": ["ads", "organic", "ads", None, "Ads", " organic", "Ａ", "\U0001f600"],
}

_DAYS = [
    "2023-12-31",
    "2024-01-15",
    "2024-01-22",
    "2024-01-23",
    "2024-03-19",
    "2024-03-20",
    "2024-03-26",
    "2024-03-27",
    "2024-04-07",
    "2024-04-08",
    *[
        f"2024-04-{day_of_month}"
        for day_of_month in (13, 14, 15, 17, 18, 19, 20, 21, 22, 22, 22, 23)
    ],
]

_TIMES_OF_DAY = [
    "00:00:00",
    "00:14:59.999999",
    "00:15:00",
    "00:45:00",
    "01:15:00.000001",
    "18:47:16.999999",
    "18:47:17",
    "19:02:17",
    "19:20:00.25",
    "19:40:00",
    "19:47:17",
    "19:47:59.5",
    "20:02:16",
    "20:02:17",
    "20:29:59",
    "20:30:00",
    "23:59:59.999999",
]

_DELAY_SECONDS = [0, 0, 0, 60, 900, 900.000001, -5, 3600, 35.5 * 3600, 6 * 86400]

# Synthetic, deliberately malformed fields that exercise each validation in the line parser.
_INVALID_TIMESTAMPS = [
    r"\N",
    "",
    "2024-04-21",
    "2024-02-30 10:00:00",
    "2023-02-29 10:00:00",
    "2024-04-21 24:00:00",
    "2024-04-21 23:59:60",
    "2024-04-21T10:00:00",
    "2024-4-21 10:00:00",
    "2024-04-21 10:00:00.5",
    "2024-04-21 10:00:00\n",
    " 2024-04-21 10:00:00",
    "0000-01-01 00:00:00",
]
_EDGE_CASE_NUMBERS = [
    *["", "-", "+5", " 5", "5\n", "5.0", "1e3", "１", r"\n", "-0", "0" * 30 + "7"],
    *[
        str(limit + offset)
        for limit in (2**31, 2**63, -(2**31), -(2**63))
        for offset in (-1, 0)
    ],
]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = Random(seed)
    feed = _add_duplicates(rng, [_make_feed_row(rng) for _ in range(1500)])
    messages = _add_duplicates(rng, [_make_message_row(rng) for _ in range(500)])
    profile_changes = [
        make_profile(
            change_id,
            _sample_user_id(rng) or 1,
            _sample_event_time(rng),
            **_sample_attributes(rng),
        )
        for change_id in range(-3, 150)
    ]
    return {
        "feed_actions": feed + _make_new_user_rows(rng),
        "message_actions": [
            row for row in messages if row["time"].date() != day("2024-04-18")
        ],
        "export_lines": _make_export_lines(rng, feed),
        "user_profiles": profile_changes + rng.sample(profile_changes, 20),
        "experiment_assignments": _assignments(rng),
        "experiments": [
            make_experiment(1, "2024-03-20", "2024-04-15", "aa"),
            make_experiment(2, "2024-04-14", "2024-04-28"),
            make_experiment(3, "2024-04-21", "2024-04-21", "AA"),
            make_experiment(4, "2024-05-01", "2024-05-07", "aa"),
            make_experiment(5, "2024-04-20", "2024-04-15"),
            make_experiment(6, "2024-04-13", "2024-04-19"),
            make_experiment(-7, "2023-12-31", "2024-01-02"),
        ],
        "ad_campaigns": [
            {"campaign_id": campaign_id, "campaign_date": day(date_str)}
            for campaign_id, date_str in enumerate(
                ["2023-12-31", "2024-04-16", *_DAYS[-6:]]
            )
        ],
        "metric_archive": _make_archive_rows(),
    }


def _sample_user_id(rng: Random) -> int | None:
    return rng.choice([None, 1, 1, 1, 2, *rng.choices(USER_IDS, k=6)])


def _sample_event_time(rng: Random) -> datetime:
    return to_datetime(f"{rng.choice(_DAYS)} {rng.choice(_TIMES_OF_DAY)}")


def _sample_attributes(rng: Random) -> dict:
    return {name: rng.choice(values) for name, values in _ATTRIBUTE_VALUES.items()}


def _sample_timestamps(rng: Random) -> dict:
    event_time = _sample_event_time(rng)
    return {
        "time": event_time,
        "loaded_at": event_time + timedelta(seconds=rng.choice(_DELAY_SECONDS)),
    }


def _make_feed_row(rng: Random) -> dict:
    action = rng.choice(
        [*["view"] * 8, *["like"] * 4, None, "View", "like ", "message"]
    )
    post_id = rng.choice([None, 1, 1, 2, 3])
    return view(
        _sample_user_id(rng),
        action=action,
        post_id=post_id,
        **_sample_timestamps(rng),
        **_sample_attributes(rng),
    )


def _make_message_row(rng: Random) -> dict:
    return make_message(
        _sample_user_id(rng),
        _sample_user_id(rng),
        **_sample_timestamps(rng),
        **_sample_attributes(rng),
    )


def _make_new_user_rows(rng: Random) -> list[dict]:
    return [_make_feed_row(rng) | {"user_id": 100 + i // 2} for i in range(300)]


def _add_duplicates(rng: Random, events: list[dict]) -> list[dict]:
    late_duplicates = [
        row | {"loaded_at": row["loaded_at"] + timedelta(days=2)} for row in events[:30]
    ]
    return events + rng.choices(events, k=50) + late_duplicates


def _assignments(rng: Random) -> list[dict]:
    assignments = [
        make_assignment(experiment_id, user_id, rng.choice([0, 0, 1, 1, 1, 2, None]))
        for experiment_id in (1, 2, 3, 4, 5, -7, 99)
        for user_id in [*USER_IDS, *range(100, 130)]
    ]
    reassignments = [
        row | {"exp_group": rng.choice([0, 1, None])}
        for row in rng.sample(assignments, 60)
    ]
    return (
        assignments
        + reassignments
        + [make_assignment(6, user_id, 1) for user_id in (1, 2, 3)]
    )


def _make_export_lines(rng: Random, feed: list[dict]) -> list[dict]:
    def format_fields(row: dict, event_col: str) -> list[str]:
        values = [
            row[name]
            for name in ("user_id", event_col, "gender", "age", "os", "source")
        ]
        return [
            f"{row['time']:%Y-%m-%d %H:%M:%S}",
            *[r"\N" if v is None else str(v) for v in values],
        ]

    lines = [("feed", format_fields(row, "action")) for row in rng.choices(feed, k=60)]
    lines += [
        ("feed", format_fields(_make_feed_row(rng), "action")) for _ in range(60)
    ] * 2
    lines += [
        ("messenger", format_fields(_make_message_row(rng), "reciever_id"))
        for _ in range(60)
    ]
    for service, event in (("feed", "view"), ("messenger", "2"), ("Feed", "view")):
        valid_fields = ["2024-02-29 10:00:00", "1", event, "0", "20", "", 'a"b\r']
        lines += [
            (service, fields)
            for fields in (
                valid_fields,
                valid_fields[:6],
                [*valid_fields, ""],
                [""],
                [" "],
                [""] * 7,
            )
        ]
        lines += [
            (service, [timestamp, *valid_fields[1:]])
            for timestamp in _INVALID_TIMESTAMPS
        ]
        lines += [
            (
                service,
                [*valid_fields[:field_index], number, *valid_fields[field_index + 1 :]],
            )
            for field_index in (1, 2, 3, 4)
            for number in _EDGE_CASE_NUMBERS
        ]
    tsv_lines = [(service, "\t".join(fields)) for service, fields in lines] + [
        ("feed", None),
        ("", None),
    ]
    return [
        make_export_line(line_number, *line, rng.choice(_DAYS))
        for line_number, line in enumerate(tsv_lines)
    ]


def _make_archive_rows() -> list[dict]:
    def make_batch(event_date: str, loaded_at: str, slices: list[tuple]) -> list[dict]:
        other_metrics = (
            "likes",
            "messages_received",
            "messages_sent",
            "users_received",
            "users_sent",
        )
        return [
            {
                "event_date": day(event_date),
                "loaded_at": to_datetime(loaded_at),
                "views": views,
            }
            | {"dimension": dimension, "dimension_value": value}
            | dict.fromkeys(other_metrics, views // 2)
            for dimension, value, views in slices
        ]

    all_slices = [
        ("gender", "0", 4),
        ("gender", None, 6),
        ("age", "20", 10),
        ("os", "", 10),
    ]
    return [
        *make_batch("2023-12-26", "2023-12-27", all_slices * 2),
        *make_batch("2023-12-27", "2023-12-28", [*all_slices, ("os", "web", 2)]),
        *make_batch("2023-12-27", "2023-12-29", all_slices),
        *make_batch("2023-12-28", "2023-12-29", all_slices),
        *make_batch("2023-12-28", "2023-12-30", all_slices[:3]),
        *make_batch("2023-12-29", "2023-12-30", [*all_slices, ("city", "Aton", 2)]),
        *make_batch("2023-12-31", "2024-01-01", all_slices[1:]),
    ]
