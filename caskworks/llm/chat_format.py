"""Format conversations for training, with DataFrame functions only.

Every turn is set between control strings: ``[INST]question[/INST]<s>answer</s>``. A text may
hold such strings itself, so each marked turn is read again by the same parser that reads
whole conversations. Where the parser does not give back the very role and text, they are
escaped and the turn is read once more; other texts stay as they are.

Escaping sets a backslash behind the first character of every control string, ``<\\/s>`` for
``</s>``, and one more where there are backslashes already. Reading takes one away, so every
text comes back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Control strings around the text of each role.
MARKS = {"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
#: Around the turn of any other role, and between the role's name and its text.
OTHER, NAMED = ("[TURN]", "[/TURN]"), "[:]"
#: The role whose texts a model learns to write.
TRAINED = "assistant"

#: A marked turn: from an opening mark to the first closing mark of its kind.
TURN = r"(?s)<<SYS>>.*?<</SYS>>|\[INST\].*?\[/INST\]|<s>.*?</s>|\[TURN\].*?\[/TURN\]"
#: A control string behind its first character.
REST = r"(</?SYS>>|/?INST\]|/?s>|/?TURN\]|:\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*+)" + REST, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*+)" + REST, r"$1$2$3")


def marked(role: Column, text: Column) -> Column:
    """The turn between its control strings."""
    turn = F.concat(F.lit(OTHER[0]), role, F.lit(NAMED), text, F.lit(OTHER[1]))
    for name, (before, after) in MARKS.items():
        turn = F.when(role == name, F.concat(F.lit(before), text, F.lit(after))).otherwise(turn)
    return turn


def _between(turn: Column, marks: tuple[str, str]) -> Column:
    return F.substr(turn, F.lit(len(marks[0]) + 1), F.char_length(turn) - sum(map(len, marks)))


def parsed(turn: Column) -> Column:
    """Role and text of one marked turn."""
    inside = _between(turn, OTHER)
    name = F.substring_index(inside, NAMED, 1)
    result = F.struct(
        unescape(name).alias("role"), unescape(F.substr(inside, F.char_length(name) + len(NAMED) + 1)).alias("text")
    )
    for role, marks in MARKS.items():
        known = F.struct(F.lit(role).alias("role"), unescape(_between(turn, marks)).alias("text"))
        result = F.when(turn.startswith(marks[0]), known).otherwise(result)
    return result


def parsed_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, in order, as an array of role and text."""
    return F.transform(F.regexp_extract_all(formatted, F.lit(TURN), F.lit(0)), parsed)


def _reads_back(turn: Column, role: Column, text: Column) -> Column:
    back = parsed(turn)
    return (F.regexp_extract(turn, TURN, 0) == turn) & (back["role"] == role) & (back["text"] == text)


def format_turns(turns: DataFrame) -> DataFrame:
    """Mark every turn of a conversation table (conv_id, turn, role, text).

    Returns conv_id, turn, ``piece`` and, for turns that a model learns to write,
    ``loss_start`` and ``loss_length``: the code points of the piece, from 0, that count in
    the loss. The pieces of a conversation, by turn, joined give its formatted text. A null
    text or role is an empty one; repeated rows are turns of their own; other columns are
    left out. A turn that could not be read back would be an error that names it.
    """
    plain = turns.select(
        "conv_id",
        "turn",
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    role, text = F.col("role"), F.col("text")
    first = plain.withColumn("piece", marked(role, text))
    kept = first.withColumn("plain", _reads_back(F.col("piece"), role, text))
    safe_role = F.when(role.isin(*MARKS), role).otherwise(escape(role))
    done = kept.withColumn("piece", F.when(F.col("plain"), F.col("piece")).otherwise(marked(safe_role, escape(text))))
    failed = F.raise_error(F.concat(F.lit("turn cannot be read back, conversation "), F.col("conv_id").cast("string")))
    sure = F.when(F.col("plain") | _reads_back(F.col("piece"), role, text), F.col("piece")).otherwise(failed.cast("string"))
    trained, (before, after) = role == TRAINED, MARKS[TRAINED]
    return done.select(
        "conv_id",
        "turn",
        sure.alias("piece"),
        F.when(trained, F.lit(len(before))).alias("loss_start"),
        F.when(trained, F.char_length("piece") - len(before) - len(after)).alias("loss_length"),
    )


def format_conversations(turns: DataFrame) -> DataFrame:
    """Each conversation as one text: conv_id, ``formatted`` and ``learned``.

    ``learned`` lists the parts of the text that count in the loss, in order and as they
    stand in it. Turns are ordered by ``turn``, null first, and then by their text. Rows
    without a conv_id are one conversation. A conversation must fit into one row.
    """
    pieces = format_turns(turns)
    learned = F.substr("piece", F.col("loss_start") + 1, F.col("loss_length"))
    rows = pieces.select("conv_id", F.struct(F.col("turn").isNotNull(), "turn", "piece", learned.alias("learned")).alias("row"))
    whole = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("row")).alias("rows"))
    return whole.select(
        "conv_id",
        F.array_join("rows.piece", "").alias("formatted"),
        F.filter("rows.learned", lambda part: part.isNotNull()).alias("learned"),
    )


def format_digests(turns: DataFrame) -> DataFrame:
    """What can be read back from each formatted conversation.

    Returns conv_id, n_turns, turns_sha256 (of role, line feed, text, line feed for every
    turn), loss_chars and loss_sha256 (of all text that counts in the loss, unescaped and
    joined) and formatted_chars.
    """
    texts = format_conversations(turns).select(
        "conv_id",
        parsed_turns(F.col("formatted")).alias("turns"),
        F.array_join(F.transform("learned", unescape), "").alias("learned"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return texts.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
