from pathlib import Path

from deskpulse.jobs.nightly import nightly_reports
from deskpulse.sql import load_sql_definition
from tests.support import assert_same_rows, collect_rows, run_sql


def test_published_reports_match_sql_and_overwrite_previous_run(
    spark, empty_dir, awkward_dir, tmp_path
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.glob("*/*"))
    row_counts = dict(collect_rows(nightly_reports(spark, awkward_dir, str(tmp_path))))

    assert set(checkpoint_dir.glob("*/*")) == checkpoints_before
    assert set(row_counts) == {path.name for path in tmp_path.glob("reports/nightly/*")}
    for name, row_count in row_counts.items():
        expected = run_sql(load_sql_definition(name), awkward_dir)
        assert row_count == expected.num_rows > 0
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/reports/nightly/{name}"), expected
        )
    assert dict(
        collect_rows(nightly_reports(spark, empty_dir, str(tmp_path)))
    ) == dict.fromkeys(row_counts, 0)
