"""Small documents that the tests share: ordinary ones and odd ones."""

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, id string, shard string, score string"

WORDS = "the river runs past old stone mills while children count boats and write their names on wet sand until evening".split()


def prose(seed: int, words: int) -> str:
    return " ".join(WORDS[(seed * 7 + k * (seed % 5 + 1) + k * k // 3) % len(WORDS)] + str((seed * k) % 9) for k in range(words))


def documents(spark, texts, first_id=1):
    """A table of documents with more columns than any operator needs, some named like its own."""
    rows = [(first_id + k, text, "en", f"s{k % 3}" if k % 4 else None, None, "a", "b", "c", "d") for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


#: Null, empty, blank, a single word, repeated texts, a long text and one without spaces.
ODD_TEXTS = [None, "", " \n\t", "word", prose(1, 40), prose(1, 40), prose(2, 3000), "x" * 5000, "éß " * 300, None]
