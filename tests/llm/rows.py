"""Small made-up tables with the columns of the corpus tables, and odd rows among them."""

import random

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def words(seed: int, n: int) -> str:
    """``n`` invented words; equal seeds give equal words."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefgh", k=pick.randint(2, 6))) for _ in range(n))


def documents(spark, texts, extra=True):
    """A documents table of these texts, numbered from 0; ``None`` ids come from pairs."""
    rows = [(*(t if isinstance(t, tuple) else (i, t)), None, None, None) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, DOCS)
    if not extra:
        return docs
    # Columns that operators use inside must not clash with these.
    return docs.selectExpr("*", "1 AS group", "'x' AS words", "2 AS node", "3 AS size", "4 AS _text", "5 AS kept_text")
