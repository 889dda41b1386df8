"""Small document tables for the tests, with the odd rows every operator must bear."""

import random

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, block long, score double"


def prose(seed: int, words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz") -> str:
    """Made-up words that hardly ever repeat."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(words))


def documents(spark, texts):
    """One row per text, ids from 0; two columns carry names the operators may use themselves."""
    rows = [(i, t, "en", "web", None if t is None else len(t), 7, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)
