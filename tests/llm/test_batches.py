import pyarrow as pa
import pytest

from cabstand.llm.arrays import rechunk_batches
from cabstand.llm.corpus import BATCH_BYTES, use_small_batches

ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.mark.parametrize("batch_rows", [1, 3, 50])
def test_rechunking_preserves_rows_and_is_independent_of_input_batch_size(batch_rows):
    table = pa.table(
        {"text": ["a" * 90, None, "", "b" * 2000, *["c" * 40] * 60, *[None] * 100]}
    )

    def rechunk_texts(batches):
        return [
            chunk["text"].to_pylist() for chunk in rechunk_batches(batches, "text", 400)
        ]

    expected = rechunk_texts(table.to_batches())
    assert rechunk_texts(table.to_batches(batch_rows)) == expected
    assert [text for chunk in expected for text in chunk] == table["text"].to_pylist()
    assert all(0 < len(chunk) < 30 for chunk in expected)


def test_limits_arrow_batch_size_without_truncating_text(spark):
    session = spark.newSession()
    use_small_batches(session)
    texts_df = session.range(40, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 1000000) AS text"
    )

    def measure_batches(batches):
        return (
            pa.record_batch({"size": [sum(map(len, batch["text"].to_pylist()))]})
            for batch in batches
        )

    batch_sizes = [
        row.size for row in texts_df.mapInArrow(measure_batches, "size long").collect()
    ]
    assert (
        sum(batch_sizes) == 40_000_000 and max(batch_sizes) <= BATCH_BYTES + 1_000_000
    )


def test_preserves_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(ARROW_BATCH_BYTES_SETTING, "1m")
    use_small_batches(session)
    assert session.conf.get(ARROW_BATCH_BYTES_SETTING) == "1m"
