import pytest

from parcelshift.cli import main


def test_job_reads_config_file_and_saves_result(spark, small_dir, tmp_path):
    config_path = tmp_path / "study.toml"
    periods = "control = { start = 2023-09-02, end = 2023-09-06 }\ntreatment = { start = 2023-09-11, end = 2023-09-15 }"
    config_path.write_text(f'{periods}\nscope = {{ business_unit = "Pharmacy" }}')
    main(
        [
            "eligible_sites",
            small_dir,
            "--study",
            str(config_path),
            "--save",
            str(tmp_path / "sites"),
        ]
    )
    assert sorted(
        row.site for row in spark.read.parquet(str(tmp_path / "sites")).collect()
    ) == ["MINT1", "MINT2"]
