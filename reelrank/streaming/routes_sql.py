"""DuckDB subqueries that decode the topics."""

from reelrank.plans.common_sql import IS_VALID, RELEASE_DATE


def _build_json_field_sql(name: str, sql_type: str) -> str:
    json_type = f"json_type(doc, '$.{name}')"
    text = f"(doc ->> '$.{name}')"
    if sql_type == "TEXT":
        return f"CASE WHEN NOT ({json_type} = 'DOUBLE' AND {text} = 'NaN') THEN {text} END AS {name}"
    if sql_type == "TEXT[]":
        return (
            f"CASE WHEN {json_type} = 'ARRAY' THEN doc ->> '$.{name}[*]' END AS {name}"
        )
    return f"CASE WHEN {json_type} IN ('BIGINT', 'UBIGINT') THEN try_cast({text} AS {sql_type}) END AS {name}"


def _build_decoded_topic_sql(topic: str, **columns: str) -> str:
    subquery = f"""(
    SELECT msg_offset, msg_time, coalesce(json_type(doc) = 'OBJECT', false) AS is_object,
           {", ".join(_build_json_field_sql(name, sql_type) for name, sql_type in columns.items())}
    FROM (SELECT *, CASE WHEN json_valid(decode(payload)) THEN decode(payload) END AS doc FROM {topic}))"""
    return (
        f"(SELECT * REPLACE ({RELEASE_DATE} AS release_date) FROM {subquery})"
        if "release_date" in columns
        else subquery
    )


_USER = dict(
    user_id="BIGINT", age="INT", sex="TEXT", occupation="TEXT", zip_code="TEXT"
)
_MOVIE = dict(
    movie_id="BIGINT",
    title="TEXT",
    release_date="TEXT",
    imdb_url="TEXT",
    genres="TEXT[]",
)
_RATING = dict(
    user_id="BIGINT", movie_id="BIGINT", rating="INT", unix_timestamp="BIGINT"
)

USER_MESSAGES = _build_decoded_topic_sql("users_topic", **_USER)
MOVIE_MESSAGES = _build_decoded_topic_sql("movies_topic", **_MOVIE)
RATING_MESSAGES = _build_decoded_topic_sql("ratings_topic", **_RATING)
COMBINED_MESSAGES = _build_decoded_topic_sql(
    "combined_topic", **(_USER | _MOVIE | _RATING)
)

VALID_MESSAGES = f"(SELECT * FROM {RATING_MESSAGES} WHERE {IS_VALID})"
ARRIVAL_EPOCH_SECONDS = "floor(epoch(msg_time))::BIGINT"
ON_TIME_MESSAGES = f"""(
    SELECT * FROM {VALID_MESSAGES}
    WHERE unix_timestamp BETWEEN {ARRIVAL_EPOCH_SECONDS} - 86400 AND {ARRIVAL_EPOCH_SECONDS} + 86400)"""
