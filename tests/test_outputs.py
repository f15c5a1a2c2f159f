"""Test that overwriting an output is atomic and never deletes existing files."""

import pytest
from pyspark.sql.functions import assert_true, col

from tests.compare import assert_rows_equal
from trialmetry.sources.exports import write_export
from trialmetry.sources.outputs import read_table, write_table


def test_overwrite_preserves_snapshot_for_existing_readers(spark, target):
    table_path = f"{target}/odd [name]"
    snapshot_df = write_table(spark.range(1), table_path)
    write_table(spark.range(5, 7), table_path)
    assert_rows_equal(read_table(spark, table_path), [(5,), (6,)])
    assert_rows_equal(snapshot_df, [(0,)])


def test_failed_write_preserves_previous_version(spark, target):
    failing_df = spark.range(9).filter(
        assert_true(col("id") < 8, "stopped by the test").isNull()
    )
    with pytest.raises(FileNotFoundError):
        read_table(spark, target)
    write_table(spark.range(1), target)
    with pytest.raises(Exception, match="stopped by the test"):
        write_table(failing_df, target)
    assert_rows_equal(read_table(spark, target), [(0,)])


@pytest.mark.parametrize("write", [write_table, write_export])
def test_write_preserves_existing_files(spark, tmp_path, write):
    (tmp_path / "notes.txt").write_text("keep")
    for _ in range(2):
        existing_files = {
            file: file.read_bytes() for file in tmp_path.rglob("*") if file.is_file()
        }
        write(spark.range(1), str(tmp_path))
        assert existing_files == {file: file.read_bytes() for file in existing_files}
