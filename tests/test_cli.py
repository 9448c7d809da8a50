"""Test running jobs from the command line."""

import inspect

import pytest

from tonegrove.cli import JOBS, main


def test_every_job_is_listed_in_help_and_has_docstring(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text and inspect.getdoc(job) for name, job in JOBS.items())


def test_passes_options_to_job_that_writes_its_own_tables(
    spark, odd_dir, out_dir, output, capsys
):
    main(["cluster_top_tracks", "--data", odd_dir, "--out", out_dir, "--set", "n=2"])
    assert {row.rank for row in output("cluster_top_tracks").read().collect()} == {1, 2}
    assert "000000.mp3" in capsys.readouterr().out


def test_writes_returned_dataframe_to_table_named_after_job(
    spark, odd_dir, out_dir, output
):
    main(
        [
            "mfcc_frames",
            "--data",
            odd_dir,
            "--out",
            out_dir,
            "--set",
            'analysis={"n_mfcc": 2}',
        ]
    )
    assert {row.coef for row in output("mfcc_frames").read().collect()} == {0, 1}


@pytest.mark.parametrize("setting", ["colour=red", "n=ten"])
def test_rejects_invalid_option_before_spark_starts(capsys, setting):
    with pytest.raises(SystemExit):
        main(["cluster_top_tracks", "--data", "anywhere", "--set", setting])
    assert f"cannot take {setting}" in capsys.readouterr().err
