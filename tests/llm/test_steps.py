import time
from pathlib import Path

from wickline.llm.steps import settle


def test_materializing_preserves_rows_and_removes_shuffle_files(spark):
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*")
        }

    existing_files = list_shuffle_files()
    df = spark.range(1000).repartition("id")
    materialized_df = settle(df)
    deadline = time.monotonic() + 10
    while list_shuffle_files() - existing_files and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files() - existing_files
    assert materialized_df.count() == df.count()
