"""Builders for small test DataFrames. All cards, devices and amounts are synthetic."""

import io
import json
import random
import re
from contextlib import redirect_stdout

from txnrisk.functions.literals import records_to_df
from txnrisk.schema import DAY, HOUR, MESSAGE_FIELDS, WEEK
from txnrisk.sources.scratch import stage

EVENT_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in MESSAGE_FIELDS.items())


def create_df(spark, schema: str, rows):
    """Create a DataFrame from tuples or dicts."""
    column_names = [field.split()[0] for field in schema.split(", ")]
    return records_to_df(
        spark,
        [
            row if isinstance(row, dict) else dict(zip(column_names, row))
            for row in rows
        ],
        schema,
    )


def create_file_backed_df(spark, schema: str, rows):
    """Like ``create_df``, but read from files in multiple partitions to mimic real input."""
    return stage(create_df(spark, schema, rows).repartition(3))


def write_tables(output_dir, **tables) -> str:
    for name, df in tables.items():
        df.write.mode("append").parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


def collect_by_key(df, key: str = "transaction_id") -> dict:
    return {row[key]: row for row in df.collect()}


def collect_column(df, name: str, order_by: str = "transaction_id") -> list:
    return [
        row[name]
        for row in sorted(
            df.select(name, order_by).collect(), key=lambda row: row[order_by]
        )
    ]


def get_query_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def shuffled_columns(df) -> list[str]:
    """Return the input columns of each shuffle in the query plan."""
    return re.findall(r"\) Exchange\nInput (.*)", get_query_plan(df))


def random_events(
    seed: int, n_events: int, n_cards: int = 6, n_devices: int = 5
) -> list[dict]:
    """Generate transactions with a hot card key, null fields, zero amounts, tied timestamps and window-boundary gaps."""
    rng = random.Random(seed)
    gaps = [0, 0, 1, 59, HOUR - 1, HOUR, HOUR + 1, DAY, DAY + 1, WEEK]
    devices = [None, None, "", "1", *(f"device {i}" for i in range(n_devices))]
    event_time, events = 0, []
    for transaction_id in rng.sample(range(2**33, 2**33 + 5 * n_events), n_events):
        event_time += rng.choices(gaps, [8, 8, 4, 8, 2, 4, 2, 2, 1, 0.5])[0]
        events.append(
            {
                "transaction_id": transaction_id,
                "transaction_dt": event_time,
                "transaction_amt": rng.choice(
                    [0.0, 0.001, 19.99, round(rng.uniform(1, 900), 3)]
                ),
                "card1": (
                    1 if rng.random() < 0.4 else rng.choice([None, *range(2, n_cards)])
                ),
                "addr1": rng.choice(
                    [None, 100.0, 101.0, float(rng.randrange(100, 130))]
                ),
                "device_info": rng.choice(devices),
            }
        )
    return events


def simulate_arrival_order(events: list[dict], seed: int) -> list[dict]:
    """Return the events in arrival order, each with a ``message_id``. About 20% arrive late, some by weeks."""
    rng = random.Random(seed)
    delays = [rng.choice([2, 10, 80]) if rng.random() < 0.2 else 0 for _ in events]
    arrival_order = sorted(range(len(events)), key=lambda i: i + delays[i])
    return [
        {**events[i], "message_id": 10 * position}
        for position, i in enumerate(arrival_order)
    ]


def as_message(event: dict) -> tuple[int, str]:
    return event["message_id"], json.dumps(
        {name: event[name] for name in MESSAGE_FIELDS}
    )
