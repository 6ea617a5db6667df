"""Request-reply pairing on a stream that is heavily skewed toward one flow."""

import random

from realmscope.operators.timelines import points_within
from realmscope.streaming import sessions
from realmscope.streaming.sessions import stream_request_pairs
from tests.building import at, write_tables
from tests.comparing import assert_matches_sql, load_reference_sql


def test_skewed_key_uses_tiled_join_and_emits_each_pair_once(
    spark, tmp_path, monkeypatch
):
    def spy_points_within(*args):
        pairs = points_within(*args)
        pair_counts.append(pairs.count())
        return pairs

    rng = random.Random(1)
    messages = []
    pair_counts = []
    monkeypatch.setattr(sessions, "CROWDED_MESSAGES", 50)
    monkeypatch.setattr(sessions, "points_within", spy_points_within)
    for message_id in range(900):
        second = rng.randrange(90)
        messages.append(
            {
                "message_id": message_id,
                "flow_id": 1 if message_id < 600 else rng.choice([None, *range(2, 60)]),
                "msg_type": rng.choice(["AS_REQ", "AS_REP"]),
                "error_code": rng.choice([None, "KRB-1004"]),
                "ts": at(seconds=second),
                "received_at": at(seconds=second + rng.randrange(200)),
            }
        )
    data_dir = write_tables(tmp_path, auth_messages=messages + messages[::50])
    result = stream_request_pairs(spark, data_dir)
    assert_matches_sql(result, load_reference_sql(stream_request_pairs), data_dir)
    assert sum(pair_counts) == result.filter("reply_id < 600").count()
