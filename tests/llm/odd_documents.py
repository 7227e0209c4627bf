"""Small documents with everything that can be odd about them; all texts are made up."""

CLASHING = "size long, shard int, position long, fp long, ids string, score double, words string, runs string"


def odd_documents(spark, texts, ids=None):
    """Rows with the given texts, doc_id from 0 on, and extra columns named like internal ones."""
    ids = list(range(len(texts))) if ids is None else ids
    rows = [(i, t, None, None, None, None, None, None, None, None) for i, t in zip(ids, texts, strict=True)]
    return spark.createDataFrame(rows, f"doc_id long, text string, {CLASHING}")


ODD_TEXTS = [None, "", " ", "\n\n", "one", "one", "é ü 日本語 🙂", "a b\tc  d \n e", "x" * 5000]
