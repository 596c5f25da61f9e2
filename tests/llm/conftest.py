import pytest


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents: nulls, empty and white-space texts, repeated rows and ids,
    a long text, shared passages, and extra columns named like results."""
    import random

    pick = random.Random(4)
    words = ["wharf", "dock", "Rider,", "lane.", "été", "näher", "12", "—", "bike", "hub", "tram", "ferry"]

    def text(n):
        return " ".join(pick.choice(words) + str(pick.randrange(500)) for _ in range(n))

    passage, long = text(80), text(3000)
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "dock"), (4, "dock"), (5, "Dock"), (6, "a  b\tc"), (7, "a b c"),
            (8, passage), (9, text(50) + " " + passage + "\n" + text(20)), (10, passage + " " + passage),
            (11, long), (12, long.replace("bike", "bikes", 1)), (13, long), (13, long), (None, "no id"), (None, None),
            (14, "x" * 900), (15, text(60)), (16, text(34)), (17, "\u00a0nbsp\u00a0 \u2003"), (18, "</s> <|end|>")]
    rows += [(20 + i, text(40) + " " + passage[:380] + " " + text(5)) for i in range(6)]
    schema = "doc_id long, text string, source string, score double, key string, part int, kept string, slot int"
    return spark.createDataFrame([(i, t, None if i is None else f"s{i % 3}", 1.0, "k", 1, "x", 7) for i, t in rows], schema)


@pytest.fixture(scope="session")
def no_documents(spark, odd_documents):
    return spark.createDataFrame([], odd_documents.schema)
