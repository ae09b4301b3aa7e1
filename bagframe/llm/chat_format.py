"""Format conversations as training text with a loss mask, and parse them back, using only DataFrame operations."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    floor,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from bagframe.llm.reply_trees import select_best_branches

# Prefix of a numeric character reference, so it must be escaped too.
ESCAPE = "&#"

PAGE_CHARS = 2_048


@dataclass(frozen=True)
class ChatTemplate:
    """Chat template that renders a turn as ``turn_start``, the role, ``role_end``, the text and ``turn_end``.

    If a role or text contains one of these markers or a ``reserved`` string, its first character is escaped as a
    character reference such as ``&#60;``. This prevents a message from injecting a turn and is fully reversible.
    """

    turn_start: str = "<s>[ROLE]"
    role_end: str = "[/ROLE]"
    turn_end: str = "</s>"
    reserved: Sequence[str] = ("<s>", "[ROLE]", "[INST]", "[/INST]", "<|")
    trained_roles: Sequence[str] = ("assistant",)

    def __post_init__(self) -> None:
        markers = {self.turn_start, self.role_end, self.turn_end}
        if len(markers) < 3 or any(
            not control or control[0] in "&#;0123456789"
            for control in self._controls()[1:]
        ):
            raise ValueError(
                "The markers must differ, and no control string may be empty or begin like a reference"
            )

    def _controls(self) -> list[str]:
        return [ESCAPE, self.turn_start, self.role_end, self.turn_end, *self.reserved]

    def _replacements(self) -> list[tuple[Column, Column]]:
        return [
            (lit(control), lit(f"{ESCAPE}{ord(control[0])};{control[1:]}"))
            for control in self._controls()
        ]

    def escape(self, text: Column) -> Column:
        for control, escaped in self._replacements():
            text = replace(text, control, escaped)
        return text

    def unescape(self, text: Column) -> Column:
        for control, escaped in reversed(self._replacements()):
            text = replace(text, escaped, control)
        return text

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of (``role``, ``text``) structs, one per turn."""

        def parse_turn(turn: Column) -> Column:
            parts = split(
                substr(turn, lit(len(self.turn_start) + 1)), re.escape(self.role_end), 2
            )
            return transform(parts, lambda part: self.unescape(part))

        turns = transform(
            array_remove(split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )
        return transform(
            turns, lambda parts: struct(parts[0].alias("role"), parts[1].alias("text"))
        )

    def read_trained_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """Extract and unescape the texts covered by the loss mask.

        Indexing by code point requires a linear scan, so the text is split into fixed-size pages and each span is
        read from only the pages it overlaps.
        """

        def extract_span(pages: Column, span: Column) -> Column:
            first_page, last_page = (
                floor(span[bound] / PAGE_CHARS).cast("int")
                for bound in ("start", "end")
            )
            page_text = array_join(
                transform(sequence(first_page, last_page), lambda i: get(pages, i)), ""
            )
            return self.unescape(
                substr(
                    page_text,
                    span["start"] % PAGE_CHARS + 1,
                    span["end"] - span["start"],
                )
            )

        paged = array(
            regexp_extract_all(formatted, lit(f"(?s).{{1,{PAGE_CHARS}}}+"), 0)
        )
        return transform(
            paged,
            lambda pages: transform(loss_spans, lambda span: extract_span(pages, span)),
        )[0]


def _render_paths(
    template: ChatTemplate, turns_per_row: int | None, turns: DataFrame
) -> DataFrame:
    role, body = (template.escape(coalesce(name, lit(""))) for name in ("role", "text"))
    rendered = concat(
        lit(template.turn_start),
        role,
        lit(template.role_end),
        "body",
        lit(template.turn_end),
    )
    group_cols = ["conv_id", "branch", "branch_score", "part"]
    window = (
        Window.partitionBy("conv_id", "branch", "part")
        .orderBy("turn")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end = (F.sum(length("written")).over(window) - len(template.turn_end)).cast("int")
    span = struct((col("end") - col("chars")).alias("start"), "end")
    return (
        turns.withColumns(
            {
                "body": body,
                "part": expr(f"turn div {turns_per_row}" if turns_per_row else "0L"),
            }
        )
        .select(
            *group_cols,
            "turn",
            "role",
            rendered.alias("written"),
            length("body").alias("chars"),
        )
        .withColumn("end", end)
        .groupBy(*group_cols)
        .agg(
            array_join(
                sort_array(collect_list(struct("turn", "written")))["written"], ""
            ).alias("text"),
            sort_array(
                collect_list(when(col("role").isin(*template.trained_roles), span))
            ).alias("loss_spans"),
        )
    )


def format_conversations(
    messages_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    per_tree: int = 1,
    turns_per_row: int | None = None,
) -> DataFrame:
    """Return one row of training text for each conversation path chosen by ``select_best_branches``.

    The output columns are ``conv_id``, ``branch``, ``branch_score``, ``part``, ``text`` and ``loss_spans``. Spans are
    end-exclusive code point offsets that cover exactly the texts of the trained roles. A null role or text is treated
    as an empty string.

    Trees can be of any size because only the selected paths are aggregated. If a path may be too long for one row,
    set ``turns_per_row`` to split it into parts, numbered from 0, that are rendered by separate tasks.
    """
    if turns_per_row is not None and turns_per_row < 1:
        raise ValueError("A row has at least one turn")
    return select_best_branches(
        messages_df, per_tree, partial(_render_paths, template, turns_per_row)
    )
