"""Format conversations for training, with a loss mask per segment.

A declarative template names the control strings of each role, which roles
carry loss, and which role may follow which. A finite-state machine over the
roles checks the turn order. Control strings inside texts are escaped: wherever
``<``, any number of backslashes and ``|`` follow each other, one backslash is
added, so that no text contains ``<|``, and removing one restores it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Marks around each turn, roles with loss, and the allowed role order."""

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>\n"
    loss_roles: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "start": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )


CHAT_MARKUP = ChatTemplate()


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def turn_order_valid(roles: Column, template: ChatTemplate = CHAT_MARKUP) -> Column:
    """Run the machine over an array of roles; false from the first forbidden step on."""

    def step(state: Column, role: Column) -> Column:
        allowed = F.lit(False)
        for before, after in template.follows.items():
            allowed = allowed | ((state == before) & role.isin(*after))
        return F.when(allowed, role).otherwise("invalid")

    return F.aggregate(roles, F.lit("start"), step) != "invalid"


def format_conversations(turns: DataFrame, template: ChatTemplate = CHAT_MARKUP) -> DataFrame:
    """One row per conversation: conv_id, valid_order and segments of text with a loss flag.

    ``turns`` has conv_id, turn, role and text; further columns are ignored.
    Turns are ordered by number, equal numbers by role and text. A null role or
    text is empty. Roles are written URL-encoded, which leaves plain names as
    they are. Joining the segments gives the training text.
    """
    ordered = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns")
    )

    def segments(turn: Column) -> Column:
        opening = F.concat(F.lit(template.turn_start), F.url_encode(turn["role"]), F.lit("\n"))
        return F.array(
            F.struct(opening.alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(turn["text"]).alias("text"), turn["role"].isin(*template.loss_roles).alias("loss")),
            F.struct(F.lit(template.turn_end).alias("text"), F.lit(False).alias("loss")),
        )

    return ordered.select(
        "conv_id",
        turn_order_valid(F.col("turns.role"), template).alias("valid_order"),
        F.flatten(F.transform("turns", segments)).alias("segments"),
    )


def parse_conversations(formatted: DataFrame, template: ChatTemplate = CHAT_MARKUP) -> DataFrame:
    """Read formatted texts back: adds ``turns``, an array of role and text.

    ``formatted`` has the joined text in column ``formatted``.
    """
    pieces = F.filter(F.split("formatted", "\\Q" + template.turn_start + "\\E"), lambda p, i: i > 0)

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        start = F.char_length(role) + 2
        text = piece.substr(start, F.char_length(piece) - F.char_length(role) - 1 - len(template.turn_end))
        return F.struct(F.url_decode(role).alias("role"), unescape(text).alias("text"))

    return formatted.withColumn("turns", F.transform(pieces, turn))


def formatted_digests(turns: DataFrame, template: ChatTemplate = CHAT_MARKUP) -> DataFrame:
    """Format every conversation and describe what its training text and loss mask hold."""
    joined = format_conversations(turns, template).select(
        "conv_id",
        "valid_order",
        F.array_join("segments.text", "").alias("formatted"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "").alias("loss_text"),
    )
    parsed = parse_conversations(joined, template)
    transcript = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(transcript, 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
        "valid_order",
    )
