"""Test JSON serialization and parsing against Python's ``json`` module. All payloads are synthetic."""

import json
import math
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.plans import common_sql, delivery
from reelrank.sources.storage import create_small_df
from reelrank.streaming import ingest
from reelrank.streaming.routes import ROUTES, USERS
from tests.comparing import connect_duckdb, run_query, collect_rows

DATASETS = {
    "users": "users",
    "movies": common_sql.CATALOG,
    "ratings": "(SELECT * EXCLUDE file_pos FROM ratings)",
    "combined": common_sql.COMBINED,
}

TEXTS = st.text() | st.lists(
    st.sampled_from(["NaN", '"', "\\", ": ", ",", "N", "}", "1.50"])
).map("".join)
NUMBERS = st.integers(-(2**65), 2**65) | st.sampled_from(
    [math.nan, 3.0, -2.5, 473883740.0, 1e20, 1e-7, 2**31]
)
VALUES = st.none() | st.booleans() | NUMBERS | TEXTS
RECORDS = st.dictionaries(
    st.sampled_from([*USERS.schema.names, "AGE", "NaN", "broken"]), VALUES
)


def read_expected_records(data_dir, dataset):
    return canonicalize_records(
        connect_duckdb(data_dir)
        .sql(f"FROM {DATASETS[dataset]}")
        .to_arrow_table()
        .to_pylist()
    )


def canonicalize_records(records):
    return Counter(
        json.dumps(record, sort_keys=True, allow_nan=False) for record in records
    )


def int_or_none(value, bits):
    return (
        value
        if type(value) is int and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
        else None
    )


def text(value):
    if value is None or value is math.nan:
        return None
    return value if isinstance(value, str) else json.dumps(value)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(RECORDS, st.integers(0, 60)), min_size=10, max_size=40))
def test_decodes_fields_independently_and_rejects_truncated_payloads(spark, cases):
    payloads, expected, reasons = [], [], []
    for record, length in cases:
        serialized = json.dumps(record)
        user_id = int_or_none(record.get("user_id"), 64)
        payloads += [serialized.encode(), serialized[:-1][:length].encode()]
        string_fields = [
            text(record.get(name)) for name in ("sex", "occupation", "zip_code")
        ]
        expected += [
            (user_id, int_or_none(record.get("age"), 32), *string_fields),
            (None,) * 5,
        ]
        reasons += ["missing_id" if user_id is None else None, "not_object"]
    messages = create_small_df(
        spark, list(enumerate(payloads)), "msg_offset long, payload binary"
    )
    assert [
        row[1:] for row in sorted(collect_rows(USERS.decode(messages, "msg_offset")))
    ] == expected
    expected_errors = [
        (offset, payloads[offset], reason)
        for offset, reason in enumerate(reasons)
        if reason
    ]
    assert sorted(collect_rows(USERS.faults(messages))) == expected_errors


def test_rejects_non_whitespace_after_json_object(spark):
    valid = [
        '{"user_id": 1} \r\n',
        '{"a": {"b": {}}, "c": [{}], "user_id": 1}',
        r'{"a": "}\"}{", "user_id": 1}',
    ]
    invalid = [
        prefix + suffix
        for prefix in valid
        for suffix in (" oops", '{"user_id": 9}', " oops}", "}", '"}', ',"a":{}}')
    ]
    payloads = [
        (offset, payload.encode()) for offset, payload in enumerate(valid + invalid)
    ]
    messages = create_small_df(spark, payloads, "msg_offset long, payload binary")
    assert [row.user_id for row in USERS.decode(messages).collect()] == [1] * len(
        valid
    ) + [None] * len(invalid)
    assert sorted(collect_rows(USERS.faults(messages))) == [
        (*row, "not_object") for row in payloads[len(valid) :]
    ]


def test_decodes_large_payload_without_truncation(spark):
    occupation = 'a \\ "NaN" ' * 100_000
    payload = json.dumps(
        {
            "occupation": occupation,
            **{str(key): "" for key in range(20_000)},
            "sex": math.nan,
        }
    )
    decoded = USERS.decode(
        create_small_df(spark, [[payload.encode()]], "payload binary")
    )
    assert collect_rows(decoded) == [(None, None, None, occupation, None)]


def test_json_export_matches_source_rows_after_rerun(spark, odd_dir, tmp_path):
    for _ in range(2):
        delivery.export_json_records(spark, odd_dir, str(tmp_path))
    for name in DATASETS:
        lines = [
            line
            for path in tmp_path.glob(f"json/{name}/part-*")
            for line in path.read_bytes().splitlines()
        ]
        assert canonicalize_records(map(json.loads, lines)) == read_expected_records(
            odd_dir, name
        )


def test_published_payloads_decode_to_source_rows(spark, odd_dir):
    messages = delivery.publish_topics(spark, odd_dir)
    assert messages.columns == [
        "topic",
        "message_key",
        "user_id",
        "movie_id",
        "payload",
    ]
    published = [(*row[:-1], json.loads(row[-1])) for row in collect_rows(messages)]
    assert all(
        row[1:4] == (None, row[4].get("user_id"), row[4].get("movie_id"))
        for row in published
    )
    for route in ROUTES:
        assert canonicalize_records(
            row[4] for row in published if row[0] == route.topic
        ) == read_expected_records(odd_dir, route.name)


def test_republished_messages_are_appended_and_ingested(spark, odd_dir, tmp_path):
    topics_dir = str(tmp_path / "topics")
    output_dir = str(tmp_path / "indexes")
    users = run_query(odd_dir, "FROM users")
    for n_copies in (1, 2):
        assert delivery.publish_topics(spark, odd_dir, topics_dir).filter(
            "topic = 'users_topic'"
        ).count() == len(users)
        assert Counter(
            collect_rows(ingest.stream_users_ingest(spark, topics_dir, output_dir))
        ) == Counter(users * n_copies)
    assert run_query(
        topics_dir, "SELECT count(DISTINCT msg_offset) FROM users_topic"
    ) == [(2 * len(users),)]
