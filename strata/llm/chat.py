"""Format conversations for training, with typed content parts and a loss mask.

A message holds parts: text, or an image, audio clip or document by reference.  Parts are flattened
in order; an attachment leaves a placeholder in the text and an entry in a list, with the tokens that
it will expand to.  Only built-in functions are used.

Control strings open with "<|".  Inside texts, every "<" that is followed by any number of backslashes
and a "|" gets one more backslash, so no text can hold a control string, and taking one backslash away
gives back the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

START, END, LINE = "<|im_start|>", "<|im_end|>\n", "<|line|>"
#: Parts that are attachments; any other kind is text.
ATTACHED = ("image", "audio", "document")


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _flattened(parts: Column) -> Column:
    """Text and placeholders of all parts in order; neighbouring texts are escaped as one, since a control
    string could be split between them."""
    def visit(seen: Column, part: Column) -> Column:
        attached = part["kind"].isin(*ATTACHED)
        placeholder = F.concat(F.lit("<|"), part["kind"], F.lit("|>"))
        return F.struct(F.when(attached, F.concat(seen["done"], escape(seen["open"]), placeholder)).otherwise(seen["done"]).alias("done"),
                        F.when(attached, F.lit("")).otherwise(F.concat(seen["open"], F.coalesce(part["text"], F.lit("")))).alias("open"))

    return F.aggregate(parts, F.struct(F.lit("").alias("done"), F.lit("").alias("open")), visit,
                       lambda seen: F.concat(seen["done"], escape(seen["open"])))


def format_chats(messages: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted, loss, attachments, attached_tokens.

    `messages` has conv_id, turn, role and parts, an array of structs of kind, text, ref and tokens.
    `loss` lists the ranges (start from 0, length) of `formatted` that hold the assistant's words.
    Messages follow their turn; equal turns follow role and parts, and repeated rows stay.  A null
    role or text counts as empty, null parts as none, a null turn comes first, and messages without a
    conv_id form one conversation.  Other columns are ignored.
    """
    parts = F.coalesce("parts", F.array().cast("array<struct<kind:string,text:string,ref:string,tokens:int>>"))
    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit(LINE))
    body = _flattened(parts)
    attached = F.transform(F.filter(parts, lambda p: p["kind"].isin(*ATTACHED)),
                           lambda p: F.struct(p["kind"].alias("kind"), p["ref"].alias("ref"), F.coalesce(p["tokens"], F.lit(0)).alias("tokens")))
    order = W.partitionBy("conv_id").orderBy("turn", "role", "parts")
    head = F.concat(F.lit(START), "shown", F.lit("\n"))
    length = F.char_length(F.concat(head, "body", F.lit(END)))
    turns = (messages.select("conv_id", "turn", "role", parts.alias("parts"))
             .withColumns({"shown": role, "body": body, "attached": attached})
             .withColumns({"place": F.row_number().over(order),
                           "at": F.coalesce(F.sum(length).over(order.rowsBetween(W.unboundedPreceding, -1)), F.lit(0))})
             .withColumn("said", F.when(F.col("role") == "assistant", F.struct(
                 (F.col("at") + F.char_length(head)).cast("int").alias("start"), F.char_length("body").alias("length")))))
    rows = F.array_sort(F.collect_list(F.struct("place", F.concat(head, "body", F.lit(END)).alias("text"), "said", "attached")))
    return (turns.groupBy("conv_id").agg(rows.alias("rows"))
            .select("conv_id", F.array_join(F.col("rows.text"), "").alias("formatted"),
                    F.filter("rows.said", lambda s: s.isNotNull()).alias("loss"), F.flatten("rows.attached").alias("attachments"))
            .withColumn("attached_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"])))


def read_turns(formatted: Column) -> Column:
    """Role and text of every turn of a formatted conversation, as they were before formatting."""
    turns = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda t: t != "")
    return F.transform(turns, lambda t: F.struct(
        unescape(F.replace(F.regexp_extract(t, r"^<\|im_start\|>([^\n]*)\n", 1), F.lit(LINE), F.lit("\n"))).alias("role"),
        unescape(F.regexp_replace(t, r"^<\|im_start\|>[^\n]*\n", "")).alias("text")))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format a table of conv_id, turn, role and text, and describe what can be read back from it.

    Per conversation: its turns, a digest of their roles and texts, the length and digest of the text
    under the loss mask, and the length of the formatted string.
    """
    text = F.struct(F.lit("text").alias("kind"), F.col("text").alias("text"), F.lit(None).cast("string").alias("ref"),
                    F.lit(None).cast("int").alias("tokens"))
    chats = format_chats(conversations.select("conv_id", "turn", "role", F.array(text).alias("parts")))
    learnt = F.array_join(F.transform("loss", lambda s: unescape(F.substring("formatted", s["start"] + 1, s["length"]))), "")
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (chats.withColumns({"turns": read_turns(F.col("formatted")), "learnt": learnt})
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
                    F.char_length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
                    F.char_length("formatted").cast("long").alias("formatted_chars")))
