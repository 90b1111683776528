"""Conversations as single training strings with a loss mask, in Spark expressions only.

Template: each run of adjacent turns of one role becomes ``<|role|>NAME\\n`` + texts +
``<|end|>``; the texts of a run are joined by ``<|next|>``, so single turns can be read
back. Inside texts and role names, ``<|`` would read as a control string: a backslash is
put between the two signs, one more where some stand there already, which is undone
exactly by taking one away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROLE_MARK = "<|role|>"
NEXT_MARK = "<|next|>"
END_MARK = "<|end|>"
LINE_MARK = "<|line|>"  # a line break in a role name


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _role_name(role: Column) -> Column:
    return F.replace(escape(role), F.lit("\n"), F.lit(LINE_MARK))


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_spans``.

    A loss span is a text to be learned: ``start`` and ``length`` in code points, and
    ``byte_start`` and ``byte_length`` in UTF-8.

    ``turns`` has ``conv_id``, ``turn``, ``role``, ``text``; other columns are ignored. A
    null role or text counts as empty. Turns are ordered by number (null first); rows with
    one number, repeated rows included, are all kept, ordered by role and then text. Rows
    with a null ``conv_id`` form one conversation. An empty table gives an empty result.
    """
    # Positions are running sums over the rows, so long conversations take linear time.
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    previous = F.lag("role").over(in_order)
    opening = F.concat(F.when(previous.isNull(), "").otherwise(END_MARK), F.lit(ROLE_MARK),
                       _role_name(F.col("role")), F.lit("\n"))
    rows = (turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
            .select("conv_id", F.row_number().over(in_order).alias("n"), "turn", "role", "text",
                    F.when(previous == F.col("role"), NEXT_MARK).otherwise(opening).alias("mark"))
            .withColumn("body", escape(F.col("text"))))
    piece = F.concat("mark", "body")
    end, byte_end = (F.sum(size(piece)).over(so_far) for size in (F.length, F.octet_length))
    span = F.struct((end - F.length("body")).alias("start"),
                    F.length("body").cast("long").alias("length"),
                    (byte_end - F.octet_length("body")).alias("byte_start"),
                    F.octet_length("body").cast("long").alias("byte_length"))
    turn = F.struct("n", piece.alias("piece"), (F.col("role") == trained_role).alias("trained"),
                    span.alias("span"))
    return (rows.select("conv_id", turn.alias("turn")).groupBy("conv_id")
            .agg(F.array_sort(F.collect_list("turn")).alias("turns"))
            .select("conv_id", F.concat(F.array_join("turns.piece", ""), F.lit(END_MARK)).alias("formatted"),
                    F.transform(F.filter("turns", lambda t: t["trained"]), lambda t: t["span"])
                    .alias("loss_spans")))


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns that a formatted conversation holds, in order."""
    runs = F.filter(F.split(formatted, r"<\|end\|>"), lambda r: r != "")

    def of_run(run: Column) -> Column:
        body_at = F.instr(run, "\n")
        name = F.substring(run, F.lit(len(ROLE_MARK) + 1), body_at - len(ROLE_MARK) - 1)
        role = unescape(F.replace(name, F.lit(LINE_MARK), F.lit("\n")))
        texts = F.split(F.substring(run, body_at + 1, F.length(run)), r"<\|next\|>")
        return F.transform(texts, lambda t: F.struct(role.alias("role"),
                                                     unescape(t).alias("text")))

    return F.flatten(F.transform(runs, of_run))


def trained_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    def cut(data: Column) -> Column:  # bytes are cut without counting code points from the start
        return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substring(
            data, s["byte_start"].cast("int") + 1, s["byte_length"].cast("int")).cast("string"))), "")

    return F.get(F.transform(F.array(formatted.cast("binary")), cut), 0)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and digests of what can be read back from each formatted conversation."""
    turns = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (formatted.withColumn("turns", read_turns(F.col("formatted")))
            .withColumn("trained", trained_text(F.col("formatted"), F.col("loss_spans")))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(turns, 256).alias("turns_sha256"),
                    F.length("trained").cast("long").alias("loss_chars"),
                    F.sha2(F.col("trained"), 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
