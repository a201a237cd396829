"""How rows reach the Python functions of a job."""

import pyarrow as pa
from pyspark.sql import functions as F

from medialoom.llm.tasks import map_rows
from medialoom.session import BATCH_BYTES, BATCH_SETTING


def test_large_rows_come_in_small_batches(spark):
    def batch_sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"bytes": [batch.nbytes]})

    spark.conf.unset(BATCH_SETTING)
    texts = spark.range(0, 3000, 1, 1).select("id", F.repeat(F.lit("a"), 10_000).alias("text"))
    lengths = map_rows(texts, lambda doc, text: (doc, len(text)), "id long, size long")
    assert lengths.agg(F.count("*"), F.sum("size")).first()[:] == (3000, 30_000_000)
    sizes = [r.bytes for r in texts.mapInArrow(batch_sizes, "bytes long").collect()]
    assert sum(sizes) >= 30_000_000 and max(sizes) < 2 * BATCH_BYTES


def test_a_batch_size_of_the_session_is_kept(spark):
    spark.conf.set(BATCH_SETTING, "1000000")
    try:
        map_rows(spark.range(1), lambda n: (n,), "n long").collect()
        assert spark.conf.get(BATCH_SETTING) == "1000000"
    finally:
        spark.conf.unset(BATCH_SETTING)
