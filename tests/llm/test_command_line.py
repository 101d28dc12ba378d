import pytest

from tests.llm.support import documents
from tests.support import assert_same_rows
from wickline.llm import __main__ as command_line


def test_writes_report_to_output_dir(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    documents(spark, [(1, "One"), (2, "oNE"), (3, "two")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    command_line.main(["exact_copies", str(tmp_path), str(tmp_path / "report")])
    report_df = spark.read.parquet(str(tmp_path / "report"))
    assert_same_rows(report_df.select("doc_id", "keep_id"), [(1, 2), (2, 2), (3, 3)])


def test_help_describes_reports(capsys):
    with pytest.raises(SystemExit):
        command_line.main(["--help"])
    assert "nearest_neighbours The ten nearest embeddings" in " ".join(
        capsys.readouterr().out.split()
    )
