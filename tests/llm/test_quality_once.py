"""The quality stage measures each text one time."""

from pyspark.sql import functions as F

from tidewater.llm import quality


def test_texts_are_measured_once(spark):
    counter = spark.sparkContext.accumulator(0)

    def seen(batches):
        for frame in batches:
            counter.add(len(frame))
            yield frame

    good = "This is a plain sentence with some usual words in it. Another one follows it here, not quite the same. " * 3
    texts = [good + " ".join(f"word{i}x{k}" for k in range(80)) + "." for i in range(30)] + ["too short", None, ""]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id bigint, text string, m int").mapInPandas(seen, "doc_id bigint, text string, m int")
    kept = quality.keep_good(docs)
    assert kept.columns == ["doc_id", "text", "m"]
    assert kept.where(F.col("doc_id") >= 30).count() == 0
    assert kept.count() > 0
    assert counter.value == len(texts)
