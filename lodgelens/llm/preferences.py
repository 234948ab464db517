"""Formatting of preference pairs for training on chosen and rejected replies.

A pair is a conversation in two versions.  Both usually start with the same
turns; these are rendered once, as the prompt, and what follows is rendered as
the chosen and the rejected completion.  The result has one row per rendered
turn, so that even an endless conversation is never gathered in one place;
readers put the rows of a part together in turn order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"


def format_preferences(chosen: DataFrame, rejected: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Render two tables of turns (``conv_id``, ``turn``, ``role``, ``text``)
    as prompts and completions.

    Result: ``conv_id``, ``part`` (prompt, chosen or rejected), ``turn``,
    ``role``, ``rendered``, and the character range ``loss_from`` to
    ``loss_to`` of ``rendered`` that a trainer learns from.  The range covers
    the text and end mark of the trained role's turns in completions, and is
    empty elsewhere.

    The prompt is the longest run of first turns in which both versions agree
    in role and text.  Rows without a conversation or turn number take no
    part.  A turn number that occurs several times is one turn with several
    messages, which are equal if the same messages occur equally often; each
    is rendered.  Null roles and texts are rendered as empty.  Equal versions
    give a prompt alone; a conversation that one side lacks gives no prompt.
    Further columns are ignored.
    """
    message = ["conv_id", "turn", "role", "text"]
    both = chosen.select(*message, F.lit(1).alias("_chosen")).unionByName(
        rejected.select(*message, F.lit(0).alias("_chosen")))
    counted = (
        both.where(F.col("conv_id").isNotNull() & F.col("turn").isNotNull())
        .groupBy(*message)
        .agg(F.sum("_chosen").alias("_in_chosen"), F.sum(1 - F.col("_chosen")).alias("_in_rejected"))
    )
    parting = counted.where(F.col("_in_chosen") != F.col("_in_rejected")).groupBy("conv_id").agg(
        F.min("turn").alias("_parting"))
    placed = counted.join(parting, "conv_id", "left")
    shared = F.col("_parting").isNull() | (F.col("turn") < F.col("_parting"))
    parts = F.when(shared, F.array(F.struct(F.lit("prompt").alias("part"), F.col("_in_chosen").alias("copies")))).otherwise(
        F.array(F.struct(F.lit("chosen").alias("part"), F.col("_in_chosen").alias("copies")),
                F.struct(F.lit("rejected").alias("part"), F.col("_in_rejected").alias("copies"))))
    rows = placed.withColumn("_part", F.explode(parts)).where(F.col("_part.copies") > 0).withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.col("_part.copies"))))
    head = F.concat(F.lit(TURN_START), F.coalesce("role", F.lit("")), F.lit("\n"))
    rendered = F.concat(head, F.coalesce("text", F.lit("")), F.lit(TURN_END))
    trained = (F.col("_part.part") != "prompt") & F.coalesce(F.col("role") == trained_role, F.lit(False))
    return rows.select(
        "conv_id", F.col("_part.part").alias("part"), "turn", "role", rendered.alias("rendered"),
        F.when(trained, F.length(head)).otherwise(0).alias("loss_from"),
        F.when(trained, F.length(rendered)).otherwise(0).alias("loss_to"),
    )
