"""Dialogues rendered once per participant, each time with that speaker as the assistant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _plain(text: F.Column) -> F.Column:
    """Text that cannot open or end a message: a space goes into what a tokenizer would read as a marker."""
    return F.replace(text, F.lit("<|"), F.lit("< |"))


def render_perspectives(turns: DataFrame) -> DataFrame:
    """Every message of every dialogue as each of its participants would be trained on it.

    Returns one row per message and perspective: conv_id, perspective, turn, role (``assistant`` for the
    perspective's own messages, ``user`` for all others, ``system`` for system messages), name (the speaker, for
    others only), rendered, and the part of it to learn: learn_start and learn_end, in characters, both null for
    messages of others. The messages of a perspective in order of turn are one training dialogue.

    Rows stay apart, so a dialogue of any length needs no task of its own. Needs conv_id, turn, role and text.
    System messages take part in every perspective and have none of their own; a dialogue of system messages alone
    gives no rows. A missing speaker is named ``unknown``, a null text counts as empty, repeated rows are repeated,
    and messages without a conv_id form one dialogue. Markers such as ``<|im_end|>`` inside texts and names get a space
    after their first character, and line feeds in names become spaces, so each message stays one message.
    """
    said = turns.select("conv_id", "turn", F.coalesce(F.nullif(F.trim("role"), F.lit("")), F.lit("unknown")).alias("speaker"),
                        F.coalesce("text", F.lit("")).alias("text"))
    people = (said.where(F.col("speaker") != "system").select(F.col("conv_id").alias("own_id"), F.col("speaker").alias("perspective"))
              .distinct())
    role = F.when(F.col("speaker") == "system", "system").when(F.col("speaker") == F.col("perspective"), "assistant").otherwise("user")
    head = F.concat(F.lit("<|im_start|>"), F.col("role"),
                    F.when(F.col("name").isNotNull(), F.concat(F.lit(" name="), _plain(F.translate("name", "\r\n", "  ")))).otherwise(F.lit("")), F.lit("\n"))
    own = F.col("role") == "assistant"
    return (said.join(people, said["conv_id"].eqNullSafe(people["own_id"]))
            .withColumn("role", role).withColumn("name", F.when(F.col("role") == "user", F.col("speaker")))
            .withColumn("head", head)
            .withColumn("rendered", F.concat("head", _plain(F.col("text")), F.lit("<|im_end|>\n")))
            .select("conv_id", "perspective", "turn", "role", "name", "rendered",
                    F.when(own, F.length("head")).alias("learn_start"),
                    F.when(own, F.length("rendered") - 1).alias("learn_end")))
