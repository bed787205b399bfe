"""Reading tables for the text operators."""

import pyarrow as pa

from shiftwise.llm.queries import read


def test_python_gets_long_texts_in_small_batches(spark, tmp_path):
    def sizes(batches):
        for part in batches:
            yield pa.RecordBatch.from_pydict({"bytes": [part.nbytes]})

    spark.range(0, 8000, 1, 1).selectExpr("id AS doc_id", "repeat('made up ', 500) AS text").write.parquet(f"{tmp_path}/documents.parquet")
    found = [r.bytes for r in read(spark, str(tmp_path), "documents").mapInArrow(sizes, "bytes long").collect()]
    assert sum(found) > 32_000_000 and max(found) < 8_000_000
