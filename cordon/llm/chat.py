"""Chat formatting with typed content parts, in DataFrame functions alone.

A message is a list of parts. Text parts are escaped and written out; image, audio and
document parts become placeholders in their order, and what they refer to is recorded with
the tokens that the placeholder stands for. All control strings begin with ``<|``, and no
escaped text holds ``<``, so a formatted chat can be read back exactly.

A turn is ``<|turn|>role``, a line break, its parts and ``<|end|>``. The loss mask has a flag
for each turn: where it is set, the loss covers all that stands between the line break and the end.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, END = "<|turn|>", "<|end|>"
# Tokens for each unit: image tiles, seconds of audio, pages of a document.
TOKENS = {"image": 256, "audio": 25, "document": 512}
PART = "struct<type: string, text: string, uri: string, units: bigint>"


def text_part(text: Column) -> Column:
    """The parts of a message that is a text alone."""
    empty = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), empty.cast("string").alias("uri"), empty.cast("long").alias("units")))


def escape(text: Column) -> Column:
    return F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&amp;"), F.lit("&"))


def visit(part: Column, on_text: Callable[[Column], Column], on_attachment: Callable[[Column], Column]) -> Column:
    """What one handler makes of a part, by its type; a part without type is text."""
    return F.when(F.coalesce(part["type"], F.lit("text")) == "text", on_text(part)).otherwise(on_attachment(part))


def _placeholder(part: Column) -> Column:
    return F.concat(F.lit("<|"), F.when(part["type"].isin(*TOKENS), part["type"]).otherwise("document"), F.lit("|>"))


def _tokens(part: Column) -> Column:
    per_unit = F.lit(TOKENS["document"])
    for kind, tokens in TOKENS.items():
        per_unit = F.when(part["type"] == kind, tokens).otherwise(per_unit)
    return (per_unit * F.greatest(F.coalesce(part["units"], F.lit(1)), F.lit(1))).cast("long")


def format_chats(
    messages: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", parts: str = "parts", trained: str = "assistant"
) -> DataFrame:
    """One row for each conversation: conv_id, formatted, loss_mask, attachments, attachment_tokens.

    Messages stand in the order of ``turn``, of equal turns by role and content; repeated rows
    are repeated turns. A NULL role or text reads as empty, a message without parts as an empty
    text. Parts of unknown type are documents, and an attachment without size counts one unit.
    Other columns are not read.
    """
    content = F.coalesce(parts, F.array().cast(f"array<{PART}>"))
    written = F.transform(content, lambda p: visit(p, lambda t: escape(t["text"]), _placeholder))
    attachments = F.transform(
        F.filter(content, lambda p: visit(p, lambda _: F.lit(False), lambda _: F.lit(True))),
        lambda p: F.struct(p["type"].alias("type"), p["uri"].alias("uri"), _tokens(p).alias("tokens")),
    )
    line = F.replace(escape(F.col(role)), F.lit("\n"), F.lit("&#10;"))
    turns = messages.select(
        F.col(conv_id).alias("conv_id"),
        F.struct(
            F.col(turn).alias("turn"),
            F.concat(F.lit(TURN), line, F.lit("\n"), F.array_join(written, ""), F.lit(END)).alias("text"),
            F.coalesce(F.col(role) == trained, F.lit(False)).alias("loss"),
            attachments.alias("attachments"),
        ).alias("message"),
    )
    chats = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("message")).alias("turns"))
    found = F.flatten("turns.attachments")
    return chats.select(
        "conv_id",
        F.array_join("turns.text", "").alias("formatted"),
        F.col("turns.loss").alias("loss_mask"),
        found.alias("attachments"),
        F.aggregate(found, F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("attachment_tokens"),
    )


def read_chats(formatted: Column) -> Column:
    """The turns of a formatted chat: an array of role and text, with placeholders as they stand."""
    turns = F.filter(F.split(formatted, r"<\|turn\|>"), lambda t: t != "")

    def read(turn: Column) -> Column:
        role = F.substring_index(turn, "\n", 1)
        text = F.substring(turn, F.length(role) + 2, F.length(turn) - F.length(role) - 1 - len(END))
        return F.struct(unescape(F.replace(role, F.lit("&#10;"), F.lit("\n"))).alias("role"), unescape(text).alias("text"))

    return F.transform(turns, read)


def chat_report(chats: DataFrame) -> DataFrame:
    """Turn counts and digests of formatted chats, read back from the formatted text and its loss mask."""
    read = chats.withColumn("read", read_chats(F.col("formatted")))
    plain = F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    under_loss = F.transform(F.filter(F.arrays_zip("read", "loss_mask"), lambda t: t["loss_mask"]), lambda t: t["read"]["text"])
    read = read.withColumn("loss", F.array_join(under_loss, ""))
    return read.select(
        "conv_id",
        F.size("read").cast("long").alias("n_turns"),
        F.sha2(F.array_join(plain, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        F.size("attachments").cast("long").alias("n_attachments"),
        "attachment_tokens",
    )
