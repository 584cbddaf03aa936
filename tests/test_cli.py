import pytest

from txnrisk.cli import jobs, main


def test_every_job_is_listed_in_help_and_has_docstring(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text and job.__doc__ for name, job in jobs().items())


def test_options_are_passed_to_job(spark, tiny_data_dir, tmp_path):
    output_dir = str(tmp_path / "result")
    options = [
        "--key-columns",
        "card1",
        "product_cd",
        "--windows",
        '{"5m": 300}',
        "--output",
        output_dir,
    ]
    main(["composite_key_velocity", tiny_data_dir, *options])
    result = spark.read.parquet(output_dir)
    assert "txn_count_5m" in result.columns
    assert result.filter("account_id like '%|%'").count() == 1000


def test_prints_result_when_output_dir_is_omitted(spark, tiny_data_dir, capsys):
    main(["top_devices", tiny_data_dir, "--k", "1"])
    assert "(none)" in capsys.readouterr().out
