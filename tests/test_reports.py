"""Test reports on small synthetic inputs against hand-computed results."""

from __future__ import annotations

import math
from datetime import date

import pytest

from chatterlens.functions.clock import DASHBOARD_OFFSET_MS, DAY_MS, MINUTE_MS
from chatterlens.plans import audience, mentions, phrases, quality
from tests.odd_tables import make_message, write_tables
from tests.support import collect_sorted

RULES = [{"rule_id": 1, "track": "gift"}, {"rule_id": 2, "track": "card"}]


@pytest.fixture
def answer(spark, tmp_path):
    return lambda query, **tables: collect_sorted(
        query(spark, write_tables(tmp_path, **tables))
    )


def post(author: str, timestamp_ms: int, text: str = "", **fields: object) -> dict:
    defaults = {
        "id_str": f"{author}{timestamp_ms}",
        "timestamp_ms": str(timestamp_ms),
        "text": text,
    }
    return {"user": {"id_str": author}, **defaults, **fields}


def day(offset: int) -> date:
    return date(1970, 1, 1 + offset)


def test_share_of_voice(answer):
    posts = [post("a", 0, "gift card"), post("a", 1, "gift"), post("b", 2, "other")]
    posts += [post("b", DAY_MS, "card"), post("b", 3 * DAY_MS, "card")]
    assert answer(mentions.share_of_voice, posts=posts, track_rules=RULES) == [
        (day(0), 1, 2, 1, 1.0, None),
        (day(0), 2, 1, 1, 0.5, None),
        (day(1), 1, 0, 0, 0.0, -2),
        (day(1), 2, 1, 1, 1.0, 0),
        (day(3), 1, 0, 0, 0.0, None),
        (day(3), 2, 1, 1, 1.0, None),
    ]


def test_association_scores(answer):
    posts = [{"text": "a b"}] * 5 + [{"text": "c d"}] * 15
    # "a b" accounts for its entire row and column in the contingency table (N = 20).
    # "c d" is excluded because its count is less than twice the expected 11.25.
    [(phrase, *scores)] = answer(phrases.pair_association_scores, posts=posts)
    log_likelihood = 2 * (5 * math.log(4) + 15 * math.log(4 / 3))
    assert (phrase, scores) == (
        "a b",
        pytest.approx([5, 1.25, 2, 3.75 / 5**0.5, log_likelihood]),
    )


def test_outages(answer):
    times = [
        (0, 0),
        (299_999, 1),
        (599_999, 300_000),
        (600_000, 299_999),
        (600_001, 400_000),
    ]
    messages = [
        make_message(n, {"timestamp_ms": event_ms}, arrival_ms)
        for n, (arrival_ms, event_ms) in enumerate(times)
    ]
    assert answer(quality.feed_outages, post_messages=messages) == [
        (299_999, 599_999, 300.0, 2)
    ]


def test_watermark_losses(answer):
    event_seconds = [10, 700, 650, 599, 590, 59]
    messages = [
        make_message(n, {"timestamp_ms": 1000 * ts})
        for n, ts in enumerate(event_seconds)
    ]
    assert answer(quality.watermark_loss_report, post_messages=messages) == [
        (0, 6, 4, 3),
        (60, 6, 3, 2),
        (600, 6, 1, 1),
        (3600, 6, 0, 0),
        (21600, 6, 0, 0),
    ]


def test_spike_phrases(answer):
    posts = [post("a", 0, "old news")] + [
        post("b", 5 * MINUTE_MS, "old news today")
    ] * 5
    assert answer(mentions.spike_phrases, posts=posts) == [
        (5 * MINUTE_MS, 5, 1, "news today", 5, 0.0),
        (5 * MINUTE_MS, 5, 2, "old news", 5, 1 / 60),
    ]


def test_rule_precision(answer):
    examples = [("gift", True), ("gift", False), ("gift", False), ("other", True)]
    posts = [post("a", n, text) for n, (text, _) in enumerate(examples)] + [
        post("b", 0, "card")
    ]
    labels = [
        {"id_str": f"a{n}", "relevant": label} for n, (_, label) in enumerate(examples)
    ]
    tables = {"posts": posts, "post_labels": labels, "track_rules": RULES}
    expected = [(1, 3, 1, 1 / 3, 0.5), (2, 0, 0, None, 0.0)]
    assert answer(mentions.rule_precision_report, **tables) == expected


def test_pending_deletions(answer):
    archived = [("f", 1), ("f", 1), ("f", 2), ("g", 2), ("h", 3)]
    lines = [
        {"file_name": name, "line": f'{{"id_str":"{post_id}"}}'}
        for name, post_id in archived
    ]
    lines.append({"file_name": "h", "line": '{"delete":{"status":{"id_str":"1"}}}'})
    notices = [make_message(0, {"delete": {"status": {"id_str": "2"}}})]
    result = answer(
        quality.archive_pending_deletions, archive_lines=lines, post_messages=notices
    )
    assert result == [("f", 2, 3), ("g", 1, 1)]


def test_withheld_posts_across_a_reconnection(answer):
    totals = [(130_000, 4), (1_000, 50), (2_000, 57), (2_000, 57), (61_000, 60)]
    payloads = [
        {"limit": {"track": total, "timestamp_ms": str(ts)}} for ts, total in totals
    ]
    messages = [
        make_message(n, payload)
        for n, payload in enumerate([*payloads, {"timestamp_ms": 59_999}])
    ]
    rows = answer(quality.withheld_post_counts, post_messages=messages)
    assert [
        ((row[0] - DASHBOARD_OFFSET_MS) // MINUTE_MS, *row[2:]) for row in rows
    ] == [
        (0, 1, 7, 8),
        (1, 0, 3, 3),
        (2, 0, 4, 4),
    ]


def test_retention(answer):
    activity = [("a", 0), ("b", 0), ("c", 1), ("a", 3), ("a", 3)]
    posts = [post(author, day_offset * DAY_MS) for author, day_offset in activity]
    assert answer(audience.author_retention, posts=posts) == [
        (day(0), day(0), 0, 2, 2, 2, 1.0),
        (day(0), day(1), 1, 2, 0, 1, 0.0),
        (day(0), day(3), 3, 2, 1, 1, 0.5),
        (day(1), day(1), 0, 1, 1, 1, 1.0),
        (day(1), day(3), 2, 1, 0, 0, 0.0),
    ]


def test_hashtag_spread_follows_links_created_before_adoption(answer):
    posts = [
        post("a", 1, "#x"),
        post("b", 2, "#X #y #z", retweeted_status={"id_str": "a1"}),
    ]
    posts += [
        post("c", ts, in_reply_to_user_id_str=target)
        for ts, target in [(0, "a"), (1, "b")]
    ]
    posts += [
        post("c", 3, "#x"),
        post("d", 4, "#x"),
        post("d", 5, in_reply_to_user_id_str="c"),
    ]
    assert answer(audience.hashtag_spread, posts=posts)[:4] == [
        ("x", "a", 1, None, "a", 0, 3),
        ("x", "b", 2, "a", "a", 1, 3),
        ("x", "c", 3, "b", "a", 2, 3),
        ("x", "d", 4, None, "d", 0, 1),
    ]


def test_burst_requires_five_authors_within_ten_minutes(answer):
    times = {
        "buy it now": [5, 6, 7, 8, 600_005],
        "just too slow": [5, 6, 7, 8, 600_006],
    }
    posts = [
        post(f"{text}{n}", ts, text)
        for text in times
        for n, ts in enumerate(times[text])
    ]
    posts += [post("alone", ts, "one busy account") for ts in range(9)]
    searched_posts = [post("e", 600_006, "@you Buy it, NOW! http://a.example")]
    searched_posts.append(post("f", 900_000, "buy it now"))
    bursts = answer(
        audience.coordinated_posting, posts=posts, searched_posts=searched_posts
    )
    assert bursts == [("buy it now", 5, 600_006, 6, 6)]


def test_profile_location_resolves_to_median_of_distinct_points(answer):
    def make_geo_post(author, location, *point):
        user = {"id_str": author, "location": location}
        return {"id_str": author, "user": user, "coordinates": {"coordinates": point}}

    posts = [make_geo_post("a", "Éton", 1, 8)] * 3 + [
        make_geo_post("a", " ÉTON, north", 2, 4)
    ]
    posts += [
        make_geo_post("b", "Éton", 4, 2),
        make_geo_post("c", "Éton", 90, 1),
        make_geo_post("d", "éton", 5, 5),
    ]
    posts += [
        make_geo_post("e", "Éton", 0, 0),
        make_geo_post("f", "éton"),
        make_geo_post("g", " , x"),
    ]
    assert answer(mentions.post_geolocation, posts=posts)[-4:] == [
        ("d", "éton", "point", 5.0, 5.0),
        ("e", "Éton", "profile", 3.0, 3.0),
        ("f", "éton", "none", None, None),
        ("g", None, "none", None, None),
    ]
