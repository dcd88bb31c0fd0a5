"""Steps whose memory must not grow with crowded places, large uploads or many workbooks."""

import os

import pyarrow as pa
from mapweave.sources import xlsx
from tests.conftest import data_root


def test_sheets_are_passed_on_in_small_batches(spark, monkeypatch):
    books = spark.read.parquet(os.path.join(data_root(), "sf0.01", "workbooks.parquet")).select("workbook_id", "content").toPandas()
    given = pa.record_batch([pa.array(books["workbook_id"]), pa.array([*books["content"][:-1], None], pa.binary())], ["upload_id", "content"])
    monkeypatch.setattr(xlsx, "CELLS_AT_ONCE", 500)
    found = list(xlsx.sheet_batches([given]))
    assert len(found) > 1
    assert [i for batch in found for i in batch.column("upload_id").to_pylist()] == books["workbook_id"].tolist()
    assert found[-1].column("rows")[-1].as_py() is None
