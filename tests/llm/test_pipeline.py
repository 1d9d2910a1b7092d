"""The corpus pipeline from raw documents to token ids."""

import uuid

import corpus_pipeline
from tests.llm.rows import DOCS, words


def sentence(seed, n=40):
    return " ".join(f"the {word} of" for word in words(seed, n).split())


def test_stages_take_effect_in_turn(spark):
    passage, item = sentence(900), sentence(901, 12)
    texts = [sentence(i) for i in range(40)]
    texts[5] = texts[4] + " more"  # a near copy
    texts[6] = texts[0]  # a copy
    texts[7] += " " + passage
    texts[8] = f"{texts[8]}\n{passage} {texts[9]}"
    texts[10] += f" {item} {texts[11]}"
    texts[12] = passage  # nothing is left of it
    rows = [(i, text, "en" if i % 2 else None, "s", len(text)) for i, text in enumerate(texts)]
    rows += [(50, None, "en", "s", 0), (51, "12 345", None, "s", 6)]
    folder = f"{spark.conf.get('spark.checkpoint.dir')}/corpus-{uuid.uuid4().hex}"
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    found = {row.doc_id: row for row in corpus_pipeline.run(spark, folder).collect()}
    # The passage stays in document 7, where it comes first; document 9 is left without words.
    assert set(found) == set(range(40)) - {5, 6, 9, 10, 11, 12}
    # The word before the passage is the same in both, so it goes too.
    assert found[7].text == texts[7] and found[8].text.split() == sentence(8).split()[:-1] + sentence(9).split()
    assert all(row.lang == "en" and len(row.ids) == 4 * row.n_tokens for row in found.values())
