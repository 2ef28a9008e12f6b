"""Chat templating: render conversations as training text with a loss mask, and parse them back."""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmstar.llm.reply_trees import (
    PART_KEY,
    MAX_MESSAGES_PER_PART,
    ReplyTrees,
    select_best_paths,
)

_ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    r"""A template that renders each turn as opening, role, separator, text and closing.

    Delimiters are escaped so that content cannot inject a turn. In text and roles, a backslash
    becomes ``\0``, the opening ``\1`` and the closing ``\2``; in roles, the separator becomes ``\3``.
    """

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>"
    between_turns: str = "\n"

    def __post_init__(self) -> None:
        delimiters = (self.opening, self.closing, self.separator)
        if any(
            not delim or _ESCAPE in delim or delim[0].isdigit() for delim in delimiters
        ):
            raise ValueError(
                "a mark must not be empty, hold a backslash or begin with a digit"
            )
        if any(
            delim.startswith(delim[i:])
            for delim in delimiters[1:]
            for i in range(1, len(delim))
        ):
            raise ValueError(
                "the closing and the separator must not end the way they begin"
            )

    def heading(self, role: Column) -> Column:
        """Build the turn header: opening delimiter, escaped role and separator."""
        return F.concat(
            F.lit(self.opening), self.escape(role, in_role=True), F.lit(self.separator)
        )

    def escape(self, text: Column, in_role: bool = False) -> Column:
        """Replace backslashes and template delimiters with escape sequences."""
        for literal, escaped in self._codes(in_role):
            text = F.replace(text, literal, escaped)
        return text

    def unescape(self, text: Column, in_role: bool = False) -> Column:
        """Undo ``escape``."""
        for literal, escaped in reversed(self._codes(in_role)):
            text = F.replace(text, escaped, literal)
        return text

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of (role, text) structs."""

        def parse_turn(turn: Column, index: Column) -> Column:
            prefix_len = F.when(index > 0, len(self.between_turns)).otherwise(0) + len(
                self.opening
            )
            parts = F.split(F.substr(turn, prefix_len + 1), rf"\Q{self.separator}\E", 2)
            role = self.unescape(parts[0], in_role=True)
            return F.struct(role.alias("role"), self.unescape(parts[1]).alias("text"))

        turns = F.filter(
            F.split(formatted, rf"\Q{self.closing}\E"), lambda turn: turn != ""
        )
        return F.transform(turns, parse_turn)

    def read_masked(self, formatted: Column, spans: Column) -> Column:
        """Return an array with the unescaped text of each loss mask span."""

        # Use a UDF because Spark's substring would rescan the whole text for every span.
        @F.arrow_udf("array<string>")
        def extract_spans(texts: pa.Array, masks: pa.Array) -> pa.Array:
            rows = zip(texts.to_pylist(), masks.to_pylist())
            parts = [
                [text[span["start"] : span["stop"]] for span in mask]
                for text, mask in rows
            ]
            return pa.array(parts, pa.list_(pa.string()))

        return F.transform(
            extract_spans(formatted, spans), lambda text: self.unescape(text)
        )

    def _codes(self, in_role: bool) -> list[tuple[Column, Column]]:
        literals = [_ESCAPE, self.opening, self.closing] + (
            [self.separator] if in_role else []
        )
        return [
            (F.lit(literal), F.lit(f"{_ESCAPE}{i}"))
            for i, literal in enumerate(literals)
        ]


def format_reply_trees(
    trees: ReplyTrees,
    template: ChatTemplate = ChatTemplate(),
    n_branches: int = 1,
    loss_roles: Sequence[str] = ("assistant",),
    part_messages: int = MAX_MESSAGES_PER_PART,
) -> DataFrame:
    """Render the best paths as rows of (conv_id, branch, part, n_parts, score, text, loss_spans).

    Each path produces one row, unless it exceeds ``part_messages`` messages. Longer paths are split
    into parts that separate tasks render; join them with ``template.between_turns`` to reassemble
    the conversation.

    ``loss_spans`` holds the start and stop offsets, in code points of the row's text, of the body
    of every turn whose role is in ``loss_roles``. A null role or text is treated as empty. See
    ``select_best_paths`` for how malformed trees are handled.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    prefix = F.when(F.col("position") > 0, template.between_turns).otherwise("")
    rendered_turn = F.concat(
        prefix, template.heading(role), "body", F.lit(template.closing)
    )
    running_window = Window.partitionBy(*PART_KEY).orderBy("position")
    stop = F.sum(F.length("written")).over(running_window) - len(template.closing)
    span = F.struct((stop - F.length("body")).alias("start"), stop.alias("stop"))
    sorted_turns = F.sort_array(F.collect_list(F.struct("position", "written")))
    return (
        select_best_paths(trees, n_branches, part_messages)
        .withColumn("body", template.escape(text))
        .withColumn("written", rendered_turn)
        .withColumn("span", F.when(role.isin(*loss_roles), span))
        .groupBy(*PART_KEY, "n_parts")
        .agg(
            F.max("score").alias("score"),
            F.array_join(sorted_turns["written"], "").alias("text"),
            F.sort_array(F.collect_list("span")).alias("loss_spans"),
        )
    )
