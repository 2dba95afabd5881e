import pyarrow as pa
from pyspark.sql import functions as F

from lossledger.llm.batches import (
    BATCH_BYTES,
    BATCH_BYTES_CONFIG_KEY,
    configure_arrow_batch_size,
)


def test_arrow_batches_are_size_limited_without_splitting_texts(spark):
    session = spark.newSession()
    configure_arrow_batch_size(session)

    def get_text_and_batch_sizes(texts: pa.Array) -> pa.Array:
        return pa.array([[len(text), len(texts)] for text in texts.to_pylist()])

    length = F.when(F.col("id") == 0, 2 * BATCH_BYTES).otherwise(BATCH_BYTES // 4)
    texts_df = session.range(13, numPartitions=1).select(
        F.repeat(F.lit("x"), length).alias("text")
    )
    sizes = [
        row[0]
        for row in texts_df.select(
            F.arrow_udf(get_text_and_batch_sizes, "array<long>")("text")
        ).collect()
    ]
    assert sizes == [[2 * BATCH_BYTES, 1], *[[BATCH_BYTES // 4, 4]] * 12]


def test_preserves_explicitly_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_CONFIG_KEY, "32m")
    configure_arrow_batch_size(session)
    assert session.conf.get(BATCH_BYTES_CONFIG_KEY) == "32m"
