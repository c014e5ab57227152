from dewline.llm.__main__ import main
from tests.llm.corpus import read_table_rows


def test_runs_job_by_name_and_saves_output(spark, small_dir, tmp_path):
    main(
        [
            "secret_report",
            "--data-dir",
            small_dir,
            "--save",
            f"{tmp_path}/report.parquet",
        ]
    )
    saved_ids = read_table_rows(tmp_path, "report", "doc_id")
    assert sorted(saved_ids) == sorted(
        read_table_rows(small_dir, "documents", "doc_id")
    )
