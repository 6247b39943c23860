"""Chat transcripts as training text, checked by reading every one of them back.

A transcript is a row of turns::

    ### role: text
    </turn>

Texts may themselves hold ``### `` or ``</turn>``.  So each rendered turn is
parsed again, and where that does not give the turn back, the marks inside it
get a backslash.  Most texts stay as they are.  Everything is done with column
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, END = "### ", "</turn>"
# A mark with all backslashes before it.  Only a mark without any belongs to the template.
_MARK = rf"(?<!\\)(\\*+)({TURN}|{END})"
_ESCAPED = rf"(?<!\\)\\(\\*+)({TURN}|{END})"
# What a role may not hold as it is, and how it is spelt instead; the backslash comes first.
_SPELT = {"\\": "\\/", ":": "\\.", "#": "\\=", "<": "\\("}


def escape(text: Column) -> Column:
    """One more backslash before each mark; ``unescape`` takes it away again."""
    return F.regexp_replace(text, _MARK, r"\\$1$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2")


def _role_out(role: Column) -> Column:
    for plain, spelt in _SPELT.items():
        role = F.replace(role, F.lit(plain), F.lit(spelt))
    return role


def _role_in(role: Column) -> Column:
    for plain, spelt in reversed(_SPELT.items()):
        role = F.replace(role, F.lit(spelt), F.lit(plain))
    return role


def _head(role: Column) -> Column:
    return F.concat(F.lit(TURN), _role_out(role), F.lit(": "))


def parse(rendered: Column) -> Column:
    """The turns (role, text) of rendered text, read from left to right by the marks alone."""

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, ": ", 1)
        said = F.get(F.split(piece.substr(F.char_length(role) + 3, F.char_length(piece)), rf"\n?(?<!\\){END}", 2), F.lit(0))
        return F.struct(_role_in(role).alias("role"), unescape(said).alias("text"))

    pieces = F.split(rendered, rf"(?<!\\){TURN}")
    return F.transform(F.slice(pieces, 2, F.size(pieces)), turn)


def _written(role: Column, text: Column) -> Column:
    """The text as it stands in a transcript: escaped if, left alone, it would not be read back the same."""
    read = parse(F.concat(_head(role), text, F.lit(f"\n{END}\n")))
    return F.when(read == F.array(F.struct(role.alias("role"), text.alias("text"))), text).otherwise(escape(text))


def format_conversations(turns: DataFrame, learned: str = "assistant") -> DataFrame:
    """One training text per conversation of ``turns(conv_id, turn, role, text)``.

    Returns conv_id and ``pieces``, an array of (text, loss) that follow each
    other: joined they are the whole transcript, and ``loss`` marks what a model
    learns to say, the texts of the role ``learned``.  Each transcript is parsed
    before it is returned; one that differed from its turns would end the job.

    Turns stand in order of ``turn``, NULL first; of equal numbers, by role and
    text, and repeated rows each count.  A NULL role or text is an empty one.
    Rows with a NULL conv_id make one conversation.  Other columns are ignored,
    and an empty table gives no rows.  Texts may be of any length, as long as a
    conversation fits in one row.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    written = rows.withColumn("written", _written(F.col("role"), F.col("text")))
    ordered = written.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text", "written"))).alias("turns"))

    def piece(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def rendered(t: Column) -> Column:
        parts = piece(_head(t["role"]), F.lit(False)), piece(t["written"], t["role"] == learned), piece(F.lit(f"\n{END}\n"), F.lit(False))
        return F.array(*parts)

    pieces = ordered.select("conv_id", "turns", F.flatten(F.transform("turns", rendered)).alias("pieces"))
    source = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    broken = F.raise_error(F.concat(F.lit("conversation is not read back as it was: "), F.col("conv_id").cast("string")))
    return pieces.select("conv_id", F.when(parse(transcript(F.col("pieces"))) == source, F.col("pieces")).otherwise(broken).alias("pieces"))


def transcript(pieces: Column) -> Column:
    """The whole text of a conversation."""
    return F.array_join(F.transform(pieces, lambda p: p["text"]), "")


def learned_text(pieces: Column) -> Column:
    """What the loss mask covers, as it was said."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p["loss"]), lambda p: unescape(p["text"])), "")


def transcript_digests(formatted: DataFrame) -> DataFrame:
    """Per conversation, lengths and digests of what its transcript says and of what is learned from it.

    Comparing them with digests of the source shows whether a stored training
    set still holds the conversations that it was made from.
    """
    whole = formatted.select("conv_id", transcript(F.col("pieces")).alias("text"), learned_text(F.col("pieces")).alias("learned"))
    read = whole.select("conv_id", parse(F.col("text")).alias("turns"), "learned", F.char_length("text").cast("bigint").alias("formatted_chars"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
