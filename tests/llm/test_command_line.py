import pandas as pd

from alertrisk.llm.__main__ import main
from tests.llm.corpus import load_documents


def test_job_writes_output(spark, tiny_dir, tmp_path):
    main(["fingerprints", tiny_dir, str(tmp_path / "out")])
    output_pdf = pd.read_parquet(tmp_path / "out")
    assert sorted(output_pdf.doc_id) == sorted(
        doc_id for doc_id, _ in load_documents(tiny_dir)
    )
    assert list(output_pdf.columns) == ["doc_id", "fingerprint", "text_hash"]
