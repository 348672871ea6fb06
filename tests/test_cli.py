import pytest

from lagline.cli import discover_jobs, main


def test_every_job_has_docstring_and_is_listed_in_help(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(
        job.__doc__ and name in help_text for name, job in discover_jobs().items()
    )


def test_job_that_writes_tables_requires_out_dir(capsys):
    with pytest.raises(SystemExit):
        main(["history_line_load", "data"])
    assert "--out-dir" in capsys.readouterr().err


def test_job_prints_or_saves_result(spark, small_data, tmp_path, capsys):
    main(["delay_bands", small_data])
    assert "2-5 min" in capsys.readouterr().out
    main(
        ["inspection_sample", small_data, "--size", "3", "--save", f"{tmp_path}/sample"]
    )
    assert spark.read.parquet(f"{tmp_path}/sample").count() == 3
