import random

import pytest

WORDS = "the of and river stone light under seven paper green cloud window music north table winter bread silver road".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ed", str(rng.randrange(90))]) for _ in range(n))


@pytest.fixture(scope="session")
def docs(spark):
    """Documents invented for these tests: copies, near copies, shared passages,
    nulls, repeated rows, very short and very long texts, and columns whose
    names operators might want for themselves."""
    base = [prose(i, 60 + 7 * i) for i in range(12)]
    passage = prose(99, 30)
    texts = base + [
        base[0], base[0].upper(), base[1] + " end", passage + " " + base[2], "x " + passage, passage,
        None, "", "   \n\t ", "one", "One", "ÉCOLE école", "two words", "a b c d e", prose(7, 9000), "12 345 !!"]
    rows = [(i, t, "en" if i % 3 else "fr", None if i == 4 else f"src{i % 2}", "x", 1.5) for i, t in enumerate(texts)]
    rows += [(None, base[3], None, None, None, None), (5, base[5], "en", "src1", "x", 1.5), (None, None, None, None, None, None)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, row string, rate double").repartition(3).cache()


@pytest.fixture(scope="session")
def nothing(docs):
    return docs.limit(0)
