import pytest

from riskloom.cli import main
from riskloom.sources.tables import read_table


def test_train_score_and_decide_end_to_end(spark, tmp_path, tiny_dir, capsys):
    input_path, project_dir, output_path, log_path = (
        str(tmp_path / name) for name in ("table", "project", "output", "log")
    )
    read_table(spark, tiny_dir, "loan_applications").dropna(
        subset="applicant_id"
    ).limit(400).write.parquet(input_path)
    main(
        [
            "train",
            project_dir,
            input_path,
            "--trees",
            "2",
            "--depth",
            "2",
            "--fill-and-scale",
        ]
    )
    main(["set-alias", project_dir, "production", "v1"])
    main(["score", project_dir, input_path, output_path, "--version", "production"])
    for _ in range(2):
        main(["decide", project_dir, input_path, log_path])
    assert capsys.readouterr().out.endswith("OK\n")
    assert (
        spark.read.parquet(output_path).count()
        == spark.read.parquet(log_path).count()
        == 400
    )


def test_score_exits_with_error_message_when_model_inputs_are_missing(
    spark, tmp_path, tiny_dir
):
    main(["import-versions", str(tmp_path), tiny_dir])
    with pytest.raises(SystemExit, match="lacks these model inputs: num_open_trades"):
        main(
            [
                "score",
                str(tmp_path),
                f"{tiny_dir}/bureau_feed.parquet",
                str(tmp_path / "output"),
            ]
        )
    assert not (tmp_path / "output").exists()


def test_runs_query_by_name(spark, tiny_dir, capsys):
    main(["query", "default_rate_by_band", tiny_dir])
    assert "4: 670-739 (Prime)" in capsys.readouterr().out
