import json

from tests.brute_force import time_order
from tests.builders import EVENT_SCHEMA, create_df, random_events, create_file_backed_df
from txnrisk.schema import MESSAGE_FIELDS
from txnrisk.sources.kafka import from_kafka_records, to_kafka_records
from txnrisk.sources.messages import decode_messages, encode_messages

REQUIRED_FIELDS_JSON = '"transaction_id": 1, "transaction_dt": 2, "transaction_amt": 3'


def decoded(spark, payloads):
    decoded_df = decode_messages(
        create_df(spark, "message_id bigint, payload string", enumerate(payloads))
    )
    return decoded_df.orderBy("message_id").collect()


def test_malformed_payloads_are_invalid(spark):
    # The malformed payloads are synthetic test data.
    payloads = [
        None,
        "",
        "null",
        "7",
        "not json",
        f"{{{REQUIRED_FIELDS_JSON}",
        f"{{{REQUIRED_FIELDS_JSON}}} more",
        f"{{{REQUIRED_FIELDS_JSON}}}, {{{REQUIRED_FIELDS_JSON}}}",
        f"[{{{REQUIRED_FIELDS_JSON}}}]",
        f"{{{REQUIRED_FIELDS_JSON},}}",
        f"{{{REQUIRED_FIELDS_JSON}}}]",
        f"{{{REQUIRED_FIELDS_JSON}}}".replace('"', "'"),
        *(
            f'{{{REQUIRED_FIELDS_JSON}}},{{"_end":{sentinel}}}] junk'
            for sentinel in ("true", '""', "null")
        ),
        *(
            f"{{{REQUIRED_FIELDS_JSON}}}".replace("1", invalid_id)
            for invalid_id in ('"1"', "1.0", "null", "true", "99999999999999999999")
        ),
        *(
            f"{{{REQUIRED_FIELDS_JSON}}}".replace("3", invalid_amount)
            for invalid_amount in ('"3"', '"NaN"', "NaN", "1e999", "[3]", "false")
        ),
    ]
    assert [row.payload for row in decoded(spark, payloads) if row.is_valid] == []


def test_optional_fields_are_null_on_type_mismatch(spark):
    mistyped, reordered = decoded(
        spark,
        [
            f'{{"device_info": 5, "card1": "7", "addr1": {{"x": 1}}, {REQUIRED_FIELDS_JSON}}}',
            f' {{"extra": [{{}}], "device_info": "\\u00e9 \\"x\\"", "addr1": 9, "card1": 4000000007, {REQUIRED_FIELDS_JSON}}}\n',
        ],
    )
    assert [mistyped[name] for name in MESSAGE_FIELDS] == [1, 2, 3.0, None, None, None]
    assert [reordered[name] for name in MESSAGE_FIELDS] == [
        1,
        2,
        3.0,
        4000000007,
        9.0,
        'é "x"',
    ]


def test_messages_for_each_card_are_ordered_within_one_partition(spark, any_slicing):
    events = sorted(random_events(8, 120), key=time_order)
    messages = (
        encode_messages(create_file_backed_df(spark, EVENT_SCHEMA, events))
        .orderBy("message_id")
        .collect()
    )
    assert [json.loads(message.payload) for message in messages] == events
    for key in {message.msg_key for message in messages}:
        key_messages = [message for message in messages if message.msg_key == key]
        assert [message.key_position for message in key_messages] == list(
            range(1, len(key_messages) + 1)
        )
        assert len({message.topic_partition for message in key_messages}) == 1


def test_kafka_round_trip_preserves_per_card_order(spark):
    events = sorted(random_events(8, 60), key=time_order)
    produced_records = to_kafka_records(
        encode_messages(create_file_backed_df(spark, EVENT_SCHEMA, events))
    ).collect()
    topic_log = [
        (record.partition, offset, record.value)
        for offset, record in enumerate(produced_records)
    ]
    consumed_df = from_kafka_records(
        create_df(spark, "partition int, offset bigint, value string", topic_log)
    )
    payloads = [
        json.loads(message.payload)
        for message in consumed_df.orderBy("message_id").collect()
    ]
    assert sorted(payloads, key=lambda e: str(e["card1"])) == sorted(
        events, key=lambda e: str(e["card1"])
    )
