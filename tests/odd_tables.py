"""Generators for small edge-case test datasets.

All content is synthetic, including the deliberately truncated and malformed JSON. The data is
skewed: one author, one text and one file each account for about a third of the rows.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from chatterlens.schemas import POST_FIELDS, Fields

START_MS = 1_709_942_400_000
MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS

WORDS = (
    "gift card red deal black friday sale haul Target TARGET's #Target targeted the a of".split()
    + "O'Shea can't don’t Café İstanbul \u212aelvin 🎯 &amp; gift-card (http://x.example)".split()
    + r"http httpd https://l.example/A'1, @Bob: @bob @@al_1 me@x.example".split()
    + r"@a@b @ ${x} @q\'% ''ss".split()
    + "#sale #Deal #a#b ##c # #x_1 #é 50% \x00 \x1f\x7f".split()
)
SAMPLE_PHRASES = (
    "one two three four five six seven eight nine",
    "two three four",
    "ha ha ha ha ha",
    "salt and pepper target",
    "#h1 #h2",
    "#h2 #h3",
    "#h3 #h4 #h5",
)
SPACES = [" "] * 20 + ["  ", "\t", "\n", "\r\n", "\x0b", "\x0c", "\u00a0", "\u3000"]
EDGE_CASE_TIMESTAMPS = (
    None,
    "",
    "n/a",
    "3",
    "0",
    "-5",
    " 1",
    "12\n",
    "1e3",
    "9" * 14,
    "0000000061000",
)
SOURCES = (
    *(None, "", "web", "<a></a>", "a>b"),
    '<a href="x">Phone &amp; Co</a>',
    "<a>\nTwo </a><b>c</b>",
)
COORDINATES = (
    *([x / 8 + 0.01, -x / 8 - 0.01] for x in range(-6, 6)),
    *([], [1.0], [0.0, 0.0], [0.0, 5.0], [181.0, 0.0], [180.0, 90.0], [-180.0, 90.0]),
    *([None, 1.0], [1.0, 2.0, 3.0]),
)
MALFORMED_LINES = (
    "",
    "   ",
    "{}",
    "503",
    "null",
    '"text"',
    "[1, 2]",
    "connection reset",
    "{'id_str': '1', 'text': 'single quotes target'}",
    '{"id_str":"7","text":"gift card torn","timestamp_ms":"1709942400000","user":{"id_str":"1"',
    '{"limit":{"track":9,"timestamp_ms":"3"}}',
    '{"delete":null,"id_str":"","a.b":1,"a":{"b":2,"":{"c":[{"d":1}]},"B":null}}',
    '{"id":"12","id_str":"12","favorite_count":"many","user":{"id_str":"u1","verified":"yes"}}',
    '{"id":1234567890123456789012345678901234567,"id_str":"13","favorite_count":99999999999}',
    '{"id":-4,"id_str":"14","created_at":5,"user":{"followers_count":1.5,"id_str":"u2"}}',
)
MALFORMED_MESSAGES = (
    None,
    "[]",
    '[{"id_str":"8","text":"in an array","timestamp_ms":"1709942400000"}]',
    '{"id_str":"9","text":"gift card","timestamp_ms":"1709942400000"} and more',
    '{"id_str":"10"}{"id_str":"11"}',
    '{\r\n "id_str": "15",\n "text": "gift red card deal target ",\n'
    ' "timestamp_ms": 1709942400000\n}\n',
    '{"id_str":"16","text":"a raw\nline break"}',
)
STOPWORD_LINES = ("the, a ,\tof,, of", "", 'and,RED, can\'t,http, @bob ,target,"sale"')
TRACKS = (
    "target",
    "gift card,card gift, GIFT",
    ",, 🎯 ,deal  deal",
    "#h1",
    "o'shea-http, sale red haul",
    "TARGET",
    "nothing",
    "",
    None,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "array<double>": pa.list_(pa.float64()),
}


def _arrow_fields(fields: Fields) -> list[tuple[str, pa.DataType]]:
    return [
        (
            name,
            (
                _ARROW_TYPES[dtype]
                if isinstance(dtype, str)
                else pa.struct(_arrow_fields(dtype))
            ),
        )
        for name, dtype in fields.items()
    ]


_MESSAGE_COLUMNS = [
    ("msg_offset", pa.int64()),
    ("msg_time", pa.timestamp("us", "UTC")),
    ("msg_key", pa.binary()),
    ("msg_value", pa.binary()),
]
_COLUMNS = {
    "posts": _arrow_fields(POST_FIELDS),
    "searched_posts": [("hit_id", pa.int64()), *_arrow_fields(POST_FIELDS)],
    "post_messages": _MESSAGE_COLUMNS,
    "count_messages": _MESSAGE_COLUMNS,
    "archive_lines": [
        ("file_name", pa.string()),
        ("line_no", pa.int64()),
        ("line", pa.string()),
    ],
    "post_labels": [
        ("id_str", pa.string()),
        ("relevant", pa.bool_()),
        ("sentiment", pa.string()),
        ("held_out", pa.bool_()),
    ],
    "stopword_lines": [("line_no", pa.int64()), ("line", pa.string())],
    "track_rules": [("rule_id", pa.int64()), ("track", pa.string())],
}


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema. Missing fields are null."""
    return pa.Table.from_pylist(rows, pa.schema(_COLUMNS[name]))


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in _COLUMNS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_message(
    offset: int, value: str | dict | None, arrival_ms: int = START_MS
) -> dict:
    """Build a row for a message table."""
    text = json.dumps(value) if isinstance(value, dict) else value
    return {
        "msg_offset": offset,
        "msg_time": datetime.fromtimestamp(arrival_ms / 1000, timezone.utc),
        "msg_value": None if text is None else text.encode(),
    }


def _random_text(rng: random.Random) -> str | None:
    draw = rng.random()
    if draw < 0.3:
        return "RT @Bob: Target gift card deal #sale #deal now "
    if draw < 0.35:
        return rng.choice([None, "", "🎯", "target"])
    parts = rng.choices(WORDS, k=400 if draw > 0.995 else rng.randint(0, 9))
    if draw < 0.6:
        parts.append(rng.choice(SAMPLE_PHRASES))
    return "".join(part + rng.choice(SPACES) for part in parts)


def _random_timestamp_ms(rng: random.Random) -> int:
    """Sample a timestamp, covering bursts, window boundaries, midnight and a one-day gap."""
    hour = rng.choice([0, 1, 11, 12, 23, 23, 24, 25, 47, 72, 95, 96, 97])
    offset_ms = rng.choice(
        [0, 30 * MINUTE_MS, rng.randrange(2 * MINUTE_MS), rng.randrange(HOUR_MS)]
    )
    return START_MS + hour * HOUR_MS + offset_ms


def _random_post(rng: random.Random, post_id: int, previous_posts: list[dict]) -> dict:
    def value_or_null(value: object, keep_prob: float = 0.9) -> object:
        return value if rng.random() < keep_prob else None

    author = {
        "id_str": value_or_null(
            "desk" if rng.random() < 0.33 else f"u{rng.randrange(25)}", 0.95
        ),
        "screen_name": rng.choice(["ann"] * 8 + ["Ann", "ännie", None]),
        "location": rng.choice(["here"] * 8 + ["here ", "", None]),
        "verified": value_or_null(rng.random() < 0.2),
        "followers_count": value_or_null(
            rng.choice([-1, 0, 7, rng.randrange(10**5), 2**31 - 1])
        ),
        "friends_count": value_or_null(rng.randrange(500)),
        "utc_offset": value_or_null(rng.choice([0, 19800, -43200, 2**31 - 1]), 0.5),
    }
    post = {
        "id_str": value_or_null(
            str(post_id if rng.random() < 0.93 else rng.randint(0, post_id)), 0.97
        ),
        "text": _random_text(rng),
        "source": rng.choice(SOURCES),
        "user": value_or_null(author, 0.97),
        "favorite_count": value_or_null(rng.randrange(3)),
        "coordinates": value_or_null(
            {"coordinates": value_or_null(rng.choice(COORDINATES))}, 0.2
        ),
        "timestamp_ms": (
            str(_random_timestamp_ms(rng))
            if rng.random() < 0.94
            else rng.choice(EDGE_CASE_TIMESTAMPS)
        ),
    }
    draw = rng.random()
    parent = rng.choice(previous_posts[-3:] + previous_posts[:1] or [post])
    if draw < 0.35:
        post["in_reply_to_status_id_str"] = rng.choice(
            [parent["id_str"]] * 9 + ["gone"]
        )
        post["in_reply_to_user_id_str"] = rng.choice(
            ["desk", (parent["user"] or {}).get("id_str")]
        )
        if len(parent["timestamp_ms"] or "") == 13 and rng.random() < 0.8:
            delay_ms = rng.choice([-1, 0, 1500, 30 * MINUTE_MS, HOUR_MS, HOUR_MS + 1])
            post["timestamp_ms"] = str(int(parent["timestamp_ms"]) + delay_ms)
    elif draw < 0.6:
        post["retweeted_status"] = {
            "id_str": rng.choice([parent["id_str"]] * 5 + ["gone", None])
        }
    return post


def _make_reply_threads() -> list[dict]:
    """Build a deep reply chain, a self-reply, and a cycle with one reply leading into it."""
    edges = [(f"deep{i + 1}", f"deep{i}") for i in range(70)]
    edges += [
        ("self", "self"),
        ("c1", "c2"),
        ("c2", "c3"),
        ("c3", "c1"),
        ("tail", "c1"),
    ]
    return [
        {"id_str": child, "in_reply_to_status_id_str": parent}
        for child, parent in edges
    ]


def _as_json(rng: random.Random, post: dict) -> str:
    document = {**post, "truncated": False, "entities": {"urls": []}, "lang": "en"}
    if (post["id_str"] or "").isdigit():
        document["id"] = 2**63 + int(post["id_str"])
    if (post["timestamp_ms"] or "").startswith("17") and rng.random() < 0.1:
        document["timestamp_ms"] = int(post["timestamp_ms"])
    return json.dumps(document, ensure_ascii=rng.random() < 0.5)


def _random_count_payloads(rng: random.Random) -> list[str | dict | None]:
    def make_payload(minute: int, count: object) -> dict:
        start, end = (
            datetime.fromtimestamp(START_MS / 1000 + 60 * bound, timezone.utc).strftime(
                "%FT%T.000Z"
            )
            for bound in (minute, minute + 1)
        )
        return {"start": start, "end": end, "count": count}

    return [
        *(make_payload(rng.randrange(-20, 20), rng.randrange(50)) for _ in range(60)),
        *(make_payload(-1, count) for count in (0, "7", 1.5, None, True)),
        {
            "start": "2024-03-09T05:30:00+05:30",
            "end": "2024-03-09T00:01:00Z",
            "count": 2**40,
        },
        {"start": "2024-03-09", "end": "2024-03-10", "count": 1},
        {"start": "2024-02-30T00:00:00Z", "end": "2024-02-30T00:01:00Z", "count": 1},
        {"start": 1709942400, "end": 1709942460, "count": 1},
        *(None, "", "ping", {"count": 3}, json.dumps(make_payload(3, 4))[:-1]),
    ]


def write_edge_case_tables(data_dir: Path, seed: int = 1, size: int = 900) -> str:
    """Generate edge-case rows for every table and write them to ``data_dir``."""
    rng = random.Random(seed)
    posts: list[dict] = []
    for index in range(size):
        posts.append(_random_post(rng, index, posts))
    posts += rng.choices(posts, k=size // 15)

    arrival_times = [
        (
            int(post["timestamp_ms"])
            if (post["timestamp_ms"] or "").startswith("17")
            else START_MS
        )
        + rng.choice([-20, 0, 300, 300, 300, 5 * MINUTE_MS, 13 * HOUR_MS])
        for post in posts
    ]
    payloads = [_as_json(rng, post) for post in posts]
    delete_notices = [
        json.dumps({"delete": {"status": {"id_str": str(i)}}}) for i in (3, 500, 10**6)
    ]
    noise = [
        (_random_timestamp_ms(rng), value)
        for value in (*MALFORMED_LINES, *MALFORMED_MESSAGES, *delete_notices)
    ]
    messages = sorted(
        [*zip(arrival_times, payloads)][size // 10 :] + noise,
        key=lambda entry: entry[0],
    )

    file_names = ["feed.1709942400000"] * 3 + [
        "feed.1709942400001",
        "Feed.abcdefghijklm",
    ]
    file_names += [
        "a.b.123456789.tmp",
        "feed.1709942400002.tmp",
        "feed.170994240000",
        "notes",
    ]
    lines = payloads[: -size // 10] + [*MALFORMED_LINES, *delete_notices]
    rng.shuffle(lines)

    tables = {
        "posts": posts + _make_reply_threads() + [{}] * 5,
        "post_messages": [
            make_message(7 * i + 3, value, arrival_ms)
            for i, (arrival_ms, value) in enumerate(messages)
        ],
        "count_messages": [
            make_message(5 * i, value)
            for i, value in enumerate(_random_count_payloads(rng))
        ],
        "archive_lines": [
            {"file_name": rng.choice(file_names), "line_no": i + 1, "line": line}
            for i, line in enumerate(lines)
        ],
        "post_labels": [
            {
                "id_str": str(i),
                "relevant": rng.choice([True, False, None]),
                "sentiment": rng.choice(["negative", "positive", "Positive", None]),
                "held_out": rng.random() < 0.25,
            }
            for i in range(0, size + 50, 2)
        ],
        "stopword_lines": [
            {"line_no": i + 1, "line": line} for i, line in enumerate(STOPWORD_LINES)
        ],
        "track_rules": [
            {"rule_id": 10 * i, "track": track} for i, track in enumerate(TRACKS)
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    search_hits = [
        _random_post(rng, index, posts) for index in range(size - 30, size + 400)
    ]
    tables["searched_posts"] = [
        {"hit_id": 3 * i, **post} for i, post in enumerate(search_hits)
    ]
    for index in range(40):
        limit_notice = {
            "track": rng.choice([1, "7", 30, 30, -1, 2.5]),
            "timestamp_ms": _random_timestamp_ms(rng),
        }
        tables["post_messages"].append(
            make_message(7 * index + 5, {"limit": limit_notice})
        )
    return write_tables(data_dir, **tables)
