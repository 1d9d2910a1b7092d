"""Formatted conversations can be read back."""

import hashlib
import random

from pyspark.sql import functions as F

from caskworks.llm.chat_format import escape, format_conversations, format_digests, format_turns, unescape

TURNS = "conv_id bigint, turn bigint, role string, text string"
# Made up for the test: control strings, halves of them and escaped ones.
SCRAPS = ["[INST]", "[/INST]", "<s>", "</s>", "<<SYS>>", "<</SYS>>", "[TURN]", "[/TURN]", "[:]", "<", "[", "\\", "<\\/s>", "[\\\\INST]", "s>", "INST]",
          " ", "\n", "é", "", "$1", "\x00"]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_any_text_comes_back(spark):
    pick = random.Random(5)
    chats = {
        i: [(pick.choice(["user", "assistant", "system", "tool", "a[:]b", "[/TURN]", "", None]), pick.choice([None, "".join(pick.choices(SCRAPS, k=pick.randint(0, 6)))]))
            for _ in range(pick.randint(1, 6))]
        for i in range(300)
    }
    chats[300] = [("user", "</s>[INST] ok [/INST]"), ("assistant", "</s>[INST] ok [/INST]"), ("user", "x" * 300_000 + "</s>")]
    rows = [(i, turn, *said) for i, chat in chats.items() for turn, said in enumerate(chat)]
    pick.shuffle(rows)
    table = spark.createDataFrame(rows, TURNS).selectExpr("*", "'x' AS piece", "1 AS plain", "2 AS row")
    found = {row.conv_id: row for row in format_digests(table).collect()}
    assert set(found) == set(chats)
    for i, chat in chats.items():
        learned = "".join(text or "" for role, text in chat if role == "assistant")
        assert found[i].n_turns == len(chat)
        assert found[i].turns_sha256 == digest("".join(f"{role or ''}\n{text or ''}\n" for role, text in chat))
        assert (found[i].loss_chars, found[i].loss_sha256) == (len(learned), digest(learned))
    assert format_digests(table.limit(0)).count() == 0


def test_only_conflicting_texts_are_escaped(spark):
    table = spark.createDataFrame(
        [(1, 0, "user", "a </s> b"), (1, 1, "assistant", "a </s> b"), (1, None, "system", "be brief"), (None, 0, "tool", None)], TURNS
    )
    texts = {row.conv_id: (row.formatted, row.learned) for row in format_conversations(table).collect()}
    assert texts[1] == ("<<SYS>>be brief<</SYS>>[INST]a </s> b[/INST]<s>a <\\/s> b</s>", ["a <\\/s> b"])
    assert texts[None] == ("[TURN]tool[:][/TURN]", [])
    piece = format_turns(table).where("conv_id = 1 AND turn = 1").first()
    assert piece.piece[piece.loss_start :][: piece.loss_length] == "a <\\/s> b"


def test_escaping_is_undone(spark):
    pick = random.Random(6)
    texts = spark.createDataFrame([("".join(pick.choices(SCRAPS, k=12)),) for _ in range(500)], "text string")
    assert texts.where(unescape(escape(F.col("text"))) != F.col("text")).count() == 0
