"""Tests for the corpus jobs CLI."""

from tapeline.llm.__main__ import main


def test_cli_prints_or_saves_result_and_writes_files_to_output_dir(
    spark, tmp_path, capsys
):
    pages = spark.createDataFrame(
        [(1, "https://example.org", "<p>")], ["page_id", "url", "html"]
    )
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    args = ["warc_round_trip", "--data", str(tmp_path)]
    main(args)
    assert "response" in capsys.readouterr().out
    main([*args, "--save", f"{tmp_path}/saved", "--output", f"{tmp_path}/archives"])
    assert spark.read.parquet(f"{tmp_path}/saved").count() == 1
    assert len(list(tmp_path.glob("archives/*.warc.gz"))) == 1
