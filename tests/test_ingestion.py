import pytest

from tests.builders import (
    collect_by_key,
    collect_column,
    create_df,
    create_file_backed_df,
    write_tables,
)
from txnrisk.plans.splits import (
    time_cut_points,
    time_split_summary,
    time_split_three_way,
)
from txnrisk.schema import DataError
from txnrisk.sources.csv_exports import validate_files, parse_lines, read_lines

LINES_SCHEMA = "file_name string, line_no bigint, line_text string"
HEADER = "transaction_id,is_fraud,transaction_dt,transaction_amt"
HISTORY_SCHEMA = (
    "transaction_id bigint, is_fraud int, transaction_dt bigint, transaction_amt double, "
    "product_cd string, card1 bigint, addr1 double"
)


def create_lines_df(spark, **files):
    return create_file_backed_df(
        spark,
        LINES_SCHEMA,
        [
            (name, i, line)
            for name, lines in files.items()
            for i, line in enumerate(lines, 1)
        ],
    )


def test_parses_fields_and_flags_malformed_lines(spark, any_slicing):
    # The malformed lines are synthetic test data.
    cases = {
        '1,2.5,"a, ""b""",x': (1, 2.5, 'a, "b"'),
        '"2",-.5e1, Café ,': (2, -5.0, " Café "),
        ',,"",': (None, None, None),
        '3,1,5" disk,"' + 'long, "" ' * 20_000 + '"': (3, 1.0, '5" disk'),
        '4,1,"open,x': None,
        '4,1,a,"x""': None,
        "5,1,short": None,
        "5,1,too,long,": None,
        "6.0,1,a,x": None,
        " 6,1,a,x": None,
        "99999999999999999999,1,a,x": None,
        "7,NaN,a,x": None,
        "7,1e999,a,x": None,
        "7,1d,a,x": None,
    }
    lines_df = create_lines_df(
        spark, export=['transaction_id,"transaction_amt",card6,memo', *cases, ""]
    )
    parsed = (
        parse_lines(
            lines_df.union(create_df(spark, LINES_SCHEMA, [("headless", 99, "1")]))
        )
        .orderBy("line_no")
        .collect()
    )
    assert [row.line_status for row in parsed] == [
        "ok" if expected else "malformed" for expected in [*cases.values(), None]
    ]
    for row, expected in zip(parsed, cases.values()):
        assert (row.transaction_id, row.transaction_amt, row.card6) == (
            expected or (None, None, None)
        )


def test_validation_reports_first_failed_check_per_file(spark):
    lines_df = create_lines_df(
        spark,
        empty=["transaction_id", "x"],
        missing_column=["transaction_id,is_fraud", "1,7"],
        bad_label=[HEADER, "1,2,5,1", "2,,5,1"],
        null_label=[HEADER, "1,,,1"],
        null_time=[HEADER, "1,0,,1", "1,0,5,1"],
        duplicate_id=[HEADER, ",0,5,1", ",0,6,1"],
        ok=[HEADER, "1,0,5,", "2,1,9,1", "broken"],
    )
    results = collect_by_key(validate_files(lines_df), "file_name")
    assert [row.verdict for row in results.values()] == list(results)
    assert len(results) == 7
    assert tuple(results["ok"])[2:] == (2, 1, 0.5, 5, 9)
    assert tuple(results["null_time"])[2:] == (2, 0, None, None, None)


def test_line_numbers_preserve_order_across_file_splits(spark, tmp_path, any_slicing):
    (tmp_path / "big.csv").write_text("".join(f"{i}\n" for i in range(1, 400)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    try:
        assert collect_column(
            read_lines(spark, str(tmp_path)), "line_text", "line_no"
        ) == [str(i) for i in range(1, 400)]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_time_splits_reject_invalid_fractions_and_empty_splits(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        card_transactions=create_df(
            spark, HISTORY_SCHEMA, [(i, 0, 5, 1.0) for i in range(9)]
        ),
    )
    with pytest.raises(ValueError, match="fraction"):
        time_split_summary(spark, input_dir, fraction=1.0)
    with pytest.raises(ValueError, match="fraction"):
        time_split_three_way(spark, input_dir, train_fraction=0.8, history_fraction=0.7)
    for job in (time_split_summary, time_split_three_way):
        with pytest.raises(DataError, match="empty"):
            job(spark, input_dir)


def test_empty_history_has_no_cut_points(spark, tmp_path):
    assert time_cut_points(
        spark,
        write_tables(tmp_path, card_transactions=create_df(spark, HISTORY_SCHEMA, [])),
    ).isEmpty()
