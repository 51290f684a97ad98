import pytest

from docketry.llm import cli
from tests.llm.corpora import make_corpus


def test_job_writes_output_and_refuses_to_overwrite_it(spark, tmp_path):
    make_corpus(spark, ["same", "same", "other", None]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    output = str(tmp_path / "fingerprints")
    arguments = ["document_fingerprints", "--data", str(tmp_path), "--output", output]
    cli.main(arguments)
    with pytest.raises(SystemExit):
        cli.main(arguments)
    fingerprints = [
        row.fingerprint for row in sorted(spark.read.parquet(output).collect())
    ]
    assert [fingerprints.index(value) for value in fingerprints] == [0, 0, 2, 3]
