"""Format conversations of typed content parts for chat training, with SQL functions only.

A turn's content is a list of parts: text, image, audio or document.  Text is
written as it is, with control strings made harmless in a way that can be
undone.  Every other part becomes a placeholder; the attachments list names
their sources in the same order, with the number of tokens that each stands for.

A turn reads ``<|start|>ROLE<|content|>TEXT<|end|>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, CONTENT, END = "<|start|>", "<|content|>", "<|end|>"
PARTS = "array<struct<kind: string, text: string, source: string, n_tokens: int>>"

#: Tokens that an attachment stands for when its part doesn't say.
DEFAULT_TOKENS = {"image": 256, "audio": 750, "document": 1024}

#: First characters of control strings, of this template and of other common ones, seen ahead of the rest.
_CONTROL = r"([<\[])(?=\||/?s>|/?INST\]|<SYS>>|</SYS>>|start_of_turn>|end_of_turn>)"
#: A placeholder's ends until control strings are broken up.  Escaped text can't hold them.
_OPEN, _CLOSE = "~2", "~3"


def _without_tildes(text: Column) -> Column:
    return F.replace(text, F.lit("~"), F.lit("~0"))


def _broken_up(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, "$1~1")


def escape(text: Column) -> Column:
    """Break up control strings by ``~1`` after their first character, and write ``~`` as ``~0``."""
    return _broken_up(_without_tildes(text))


def _content(parts: Column) -> Column:
    """All parts of a turn as text, with placeholders for attachments.

    Parts are joined before control strings are broken up, since neighbouring
    texts can form one together.
    """
    written = lambda part: F.when(_is_text(part), _without_tildes(F.coalesce(part["text"], F.lit("")))).otherwise(
        F.concat(F.lit(_OPEN), _without_tildes(part["kind"]), F.lit(_CLOSE))
    )
    joined = _broken_up(F.array_join(F.transform(parts, written), ""))
    return F.replace(F.replace(joined, F.lit(_OPEN), F.lit("<|")), F.lit(_CLOSE), F.lit("|>"))


def _is_text(part: Column) -> Column:
    return F.coalesce(part["kind"], F.lit("text")) == "text"


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.replace(F.replace(text, F.lit("~1"), F.lit("")), F.lit("~0"), F.lit("~"))


def text_parts(text: Column) -> Column:
    """The content of a turn that is only text; null counts as empty."""
    part = F.struct(F.lit("text").alias("kind"), F.coalesce(text, F.lit("")).alias("text"), F.lit(None).alias("source"), F.lit(None).alias("n_tokens"))
    return F.array(part).cast(PARTS)


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, parts).

    ``formatted`` is the whole conversation, its turns in order (equal turn
    numbers by role and content).  ``segments`` holds the same text in pieces,
    each marked whether it is under the loss mask, which covers the content of
    ``trained_role`` and nothing else.  ``attachments`` lists the placeholders'
    kind, source and tokens in order, and ``attachment_tokens`` adds them up.
    Null role, parts or text count as empty; a part of unknown kind is treated
    as an attachment of 0 tokens.  A conversation is one value, so it has to fit
    in memory as its text does.  Other columns are ignored.
    """
    parts = F.coalesce(F.col("parts").cast(PARTS), F.array().cast(PARTS))
    defaults = F.create_map(*(F.lit(x) for pair in DEFAULT_TOKENS.items() for x in pair))
    attached = lambda part: F.struct(
        part["kind"].alias("kind"), part["source"].alias("source"), F.coalesce(part["n_tokens"], F.try_element_at(defaults, part["kind"]), F.lit(0)).alias("n_tokens")
    )
    role = F.coalesce("role", F.lit(""))
    row = F.struct(
        F.col("turn").cast("long").alias("turn"),
        F.concat(F.lit(START), escape(role), F.lit(CONTENT)).alias("head"),
        _content(parts).alias("content"),
        (role == trained_role).alias("trained"),
        F.transform(F.filter(parts, lambda part: ~_is_text(part)), attached).alias("attachments"),
    )
    grouped = turns.select("conv_id", row.alias("row")).groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(
        F.transform(
            "rows",
            lambda r: F.array(segment(r["head"], F.lit(False)), segment(r["content"], r["trained"]), segment(F.lit(END), F.lit(False))),
        )
    )
    shaped = grouped.select("conv_id", segments.alias("segments"), F.flatten("rows.attachments").alias("attachments"))
    return shaped.select(
        "conv_id",
        F.array_join("segments.text", "").alias("formatted"),
        "segments",
        "attachments",
        F.aggregate("attachments.n_tokens", F.lit(0).cast("long"), lambda total, n: total + n).alias("attachment_tokens"),
    )


def read_turns(formatted: Column) -> Column:
    """Role and text of every turn of a formatted conversation, unescaped; placeholders stay as they are."""
    bodies = F.slice(F.split(formatted, r"<\|start\|>"), 2, 1 << 30)
    return F.transform(
        bodies,
        lambda turn: F.struct(
            unescape(F.substring_index(turn, CONTENT, 1)).alias("role"),
            unescape(F.substring_index(F.substring_index(turn, CONTENT, -1), END, 1)).alias("text"),
        ),
    )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Describe formatted conversations by what is read back from them: turns, trained text and length."""
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    trained = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    read = formatted.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), F.array_join(trained, "").alias("trained"))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
