"""Schemas for posts, topic messages and auxiliary tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

Fields = Mapping[str, "str | Fields"]

# The author profile that the feed embeds in every post.
USER_FIELDS: Fields = {
    "id_str": "string",
    "name": "string",
    "screen_name": "string",
    "location": "string",
    "description": "string",
    "verified": "boolean",
    "followers_count": "int",
    "friends_count": "int",
    "listed_count": "int",
    "favourites_count": "int",
    "statuses_count": "int",
    "created_at": "string",
    "utc_offset": "int",
    "time_zone": "string",
    "geo_enabled": "boolean",
    "lang": "string",
    "profile_image_url_https": "string",
}

# The columns of the typed post table.
POST_FIELDS: Fields = {
    "id_str": "string",
    "created_at": "string",
    "text": "string",
    "source": "string",
    "in_reply_to_status_id_str": "string",
    "in_reply_to_user_id_str": "string",
    "in_reply_to_screen_name": "string",
    "user": USER_FIELDS,
    "quote_count": "int",
    "reply_count": "int",
    "retweet_count": "int",
    "favorite_count": "int",
    "coordinates": {"coordinates": "array<double>", "type": "string"},
    "timestamp_ms": "string",
    "retweeted_status": {"id_str": "string"},
}

# The post schema for streaming jobs. Flags, counters and semi-structured objects are declared as
# strings, so they are read as raw JSON text regardless of their type in the feed.
STREAM_FIELDS: Fields = {
    "created_at": "string",
    "id": "decimal(38,0)",
    "id_str": "string",
    "text": "string",
    "source": "string",
    "truncated": "string",
    "in_reply_to_status_id": "string",
    "in_reply_to_status_id_str": "string",
    "in_reply_to_user_id": "string",
    "in_reply_to_user_id_str": "string",
    "in_reply_to_screen_name": "string",
    "user": USER_FIELDS,
    "geo": "string",
    "coordinates": "string",
    "place": "string",
    "contributors": "string",
    "retweeted_status": {"id_str": "string"},
    "is_quote_status": "string",
    "quote_count": "string",
    "reply_count": "string",
    "retweet_count": "string",
    "favorite_count": "string",
    "entities": "string",
    "favorited": "string",
    "retweeted": "string",
    "lang": "string",
    "timestamp_ms": "string",
}

# The notice that the feed sends when a post is deleted.
DELETION_FIELDS: Fields = {"delete": {"status": {"id_str": "string"}}}

# The rate limit notice, which reports how many posts the feed has withheld since connecting.
LIMIT_FIELDS: Fields = {"limit": {"track": "string", "timestamp_ms": "string"}}

MESSAGE_SCHEMA = (
    "msg_offset bigint, msg_time timestamp, msg_key binary, msg_value binary"
)


def table_schema(fields: Fields) -> str:
    """Return the DDL schema string for a table with the given fields."""
    return ", ".join(
        f"`{name}` {data_type if isinstance(data_type, str) else struct_type(data_type)}"
        for name, data_type in fields.items()
    )


def struct_type(fields: Fields) -> str:
    """Return the DDL type string for a struct with the given fields."""
    return f"struct<{table_schema(fields)}>"


def select_fields(fields: Fields, paths: Iterable[str]) -> Fields:
    """Prune ``fields`` to the given dotted ``paths``, such as ``user.id_str``."""
    subpaths_by_field: dict[str, list[str]] = {}
    for path in paths:
        name, _, subpath = path.partition(".")
        subpaths_by_field.setdefault(name, []).append(subpath)
    return {
        name: select_fields(fields[name], subpaths) if all(subpaths) else fields[name]
        for name, subpaths in subpaths_by_field.items()
    }


TABLE_SCHEMAS = {
    "posts": table_schema(POST_FIELDS),
    "searched_posts": table_schema({"hit_id": "bigint", **POST_FIELDS}),
    "post_messages": MESSAGE_SCHEMA,
    "count_messages": MESSAGE_SCHEMA,
    "archive_lines": "file_name string, line_no bigint, line string",
    "post_labels": "id_str string, relevant boolean, sentiment string, held_out boolean",
    "stopword_lines": "line_no bigint, line string",
    "track_rules": "rule_id bigint, track string",
}
