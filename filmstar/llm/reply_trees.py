"""Select the best root-to-leaf paths in reply trees using pointer-jumping self-joins.

The first pass finds each message's ancestors at distances 1, 2, 4 and so on, accumulating the depth
and score of its path from the root. Leaves are ranked on those values. The second pass replays the
jump tables in reverse to list the messages on the selected paths. Each pass takes O(log depth)
joins. Message text is excluded from them and only shuffled at the end: once, or twice in large trees.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmstar.llm.frames import Lookup
from filmstar.operators.ordered import with_previous_value
from filmstar.operators.ranking import top_per_group
from filmstar.operators.skew import HotKeys
from filmstar.runtime import materialize, materialize_measured
from filmstar.sizing import coalesce_for_row_count

PART_KEY = ["conv_id", "branch", "part"]
MAX_MESSAGES_PER_PART = 1_024

_MESSAGE_KEY = ["conv_id", "message_id"]


class ReplyTrees(NamedTuple):
    """Reply structure and message content, stored as separate DataFrames.

    ``replies`` holds (conv_id, message_id, parent_id, score), and ``contents`` holds (conv_id,
    message_id, role, text). With ``rows_are_turns``, each content row of a message is a turn.
    """

    replies: DataFrame
    contents: DataFrame
    rows_are_turns: bool

    @classmethod
    def of_messages(cls, messages: DataFrame) -> "ReplyTrees":
        """Build trees from rows of (conv_id, message_id, parent_id, role, text, score).

        Rows with a null conv_id or message_id are dropped. Duplicate ids resolve to the minimum
        parent, score and content. Other columns are ignored.
        """
        valid_df = messages.dropna(subset=_MESSAGE_KEY)
        replies = valid_df.select(*_MESSAGE_KEY, "parent_id", "score")
        return cls(
            replies,
            valid_df.select(*_MESSAGE_KEY, "role", "text"),
            rows_are_turns=False,
        )

    @classmethod
    def of_turns(cls, turns: DataFrame) -> "ReplyTrees":
        """Build chains from (conv_id, turn, role, text) rows; each turn replies to the previous one.

        Duplicate rows are kept. Rows with the same turn are ordered by role and text, with nulls
        last. Rows with a null conv_id are dropped, and other columns are ignored.
        """
        id_expr = f"nvl(bigint(turn), {2**63 - 1}) AS message_id"
        contents = turns.filter("conv_id IS NOT NULL").selectExpr(
            "conv_id", id_expr, "role", "text"
        )
        message_keys = contents.select(*_MESSAGE_KEY).distinct()
        hot_keys = HotKeys.find(contents, "conv_id")
        replies = with_previous_value(
            message_keys, hot_keys, ["message_id"], "message_id", "parent_id"
        )
        return cls(
            replies.withColumn("score", F.lit(0.0)), contents, rows_are_turns=True
        )


def select_best_paths(
    trees: ReplyTrees, branches: int = 1, part_messages: int = MAX_MESSAGES_PER_PART
) -> DataFrame:
    """Return the best paths' turns: (conv_id, branch, part, n_parts, score, position, role, text).

    A path's score is the mean of its message scores, treating null and NaN as 0. The top
    ``branches`` paths of each tree are numbered from 1; ties go to the longer path and then to the
    smaller leaf id. A message whose parent is null or unknown is a root. Messages in a cycle, and
    their descendants, are excluded.

    Paths are split into a new ``part`` every ``part_messages`` messages so that no task has to hold
    a very long path. Parts, and turn positions within each part, are numbered from 0.
    """
    if part_messages < 1:
        raise ValueError("a part must hold at least one message")
    steps = _select_path_messages(trees.replies, branches).selectExpr(
        "*",
        f"int(level div {part_messages}) AS part",
        f"int((depth - 1) div {part_messages} + 1) AS n_parts",
    )
    content_expr = "struct(role IS NULL, role, text IS NULL, text) AS content"
    turns_expr = (
        "sort_array(collect_list(content))"
        if trees.rows_are_turns
        else "array(min(content))"
    )
    part_window = Window.partitionBy(*PART_KEY).orderBy("level", "copy")
    return (
        _with_part(trees.contents, steps, part_messages)
        .selectExpr(*_MESSAGE_KEY, "part", content_expr, "NULL AS step")
        .union(
            steps.selectExpr(
                *_MESSAGE_KEY, "part", "NULL", "struct(branch, n_parts, score, level)"
            )
        )
        .repartition("conv_id", "part")
        .groupBy(*_MESSAGE_KEY, "part")
        .agg(F.expr(turns_expr).alias("said"), F.collect_list("step").alias("steps"))
        .selectExpr("conv_id", "part", "said", "inline(steps)")
        .selectExpr(
            *PART_KEY,
            "n_parts",
            "score",
            "level",
            "posexplode(said) AS (copy, content)",
        )
        .withColumn("position", F.row_number().over(part_window) - 1)
        .select(
            *PART_KEY, "n_parts", "score", "position", "content.role", "content.text"
        )
    )


def _with_part(contents: DataFrame, steps: DataFrame, part_messages: int) -> DataFrame:
    """Add ``part``. Only trees larger than one part need a join, which drops off-path messages."""
    tree_sizes = contents.groupBy("conv_id").count()
    large_trees = Lookup.of(
        tree_sizes.filter(F.col("count") > part_messages).drop("count")
    )
    if not large_trees.n_rows:
        return contents.withColumn("part", F.lit(0))
    small_trees = large_trees.join_to(contents, "conv_id", "anti").withColumn(
        "part", F.lit(0)
    )
    parts = (
        large_trees.join_to(steps, "conv_id", "semi")
        .select(*_MESSAGE_KEY, "part")
        .distinct()
    )
    return small_trees.unionByName(
        large_trees.join_to(contents, "conv_id", "semi").join(parts, _MESSAGE_KEY)
    )


def _select_path_messages(replies: DataFrame, branches: int) -> DataFrame:
    """Return (conv_id, message_id, level) for the best paths, with their branch, score and depth."""
    score = F.expr("nanvl(nvl(double(min(score)), 0D), 0D) AS total")
    nodes, metrics = materialize_measured(
        replies.groupBy(*_MESSAGE_KEY).agg(F.min("parent_id").alias("above"), score),
        size=F.count("*"),
    )
    nodes = coalesce_for_row_count(nodes, metrics["size"])
    rooted_nodes, jump_tables = _accumulate_to_root(nodes)
    parents = nodes.selectExpr("conv_id", "above AS message_id").distinct()
    leaves = rooted_nodes.join(parents, _MESSAGE_KEY, "anti").withColumn(
        "score", F.expr("total / depth")
    )
    order = [F.desc("score"), F.desc("depth"), "message_id"]
    top_leaves = top_per_group(leaves, ["conv_id"], order, branches, "branch")

    path_columns = "conv_id", "int(branch) AS branch", "score", "depth"
    steps = top_leaves.selectExpr(*path_columns, "message_id", "depth - 1 AS level")
    steps = coalesce_for_row_count(materialize(steps), metrics["size"])
    for power, jump_table in reversed(list(enumerate(jump_tables))):
        stack_expr = f"stack(2, message_id, level, above, level - {2**power}L) AS (message_id, level)"
        steps = steps.join(jump_table, _MESSAGE_KEY, "left").selectExpr(
            *path_columns, stack_expr
        )
        steps = steps.filter("level >= 0")
    return materialize(steps)


def _accumulate_to_root(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return the depth and total score of each message that reaches a root, and the jump tables.

    After k iterations, a message has summed 2**k messages from itself towards the root (fewer if it
    reached the root), and ``above`` points to the next ancestor.
    """
    state = nodes.withColumn("depth", F.lit(1).cast("bigint"))
    jump_tables, prev_n_active = [], None
    while True:
        active_nodes = state.filter("above IS NOT NULL")
        jump_tables.append(active_nodes.select(*_MESSAGE_KEY, "above"))
        ancestors = state.selectExpr(
            "conv_id", "message_id AS above", "struct(above, total, depth) AS ahead"
        )
        updated_nodes = (
            HotKeys.find(active_nodes, "conv_id", "above")
            .join(active_nodes, ancestors, "left")
            .selectExpr(
                *_MESSAGE_KEY,
                "ahead.above AS above",
                "total + nvl(ahead.total, 0) AS total",
                "depth + nvl(ahead.depth, 0) AS depth",
            )
        )
        state, metrics = materialize_measured(
            updated_nodes.unionByName(state.filter("above IS NULL")),
            size=F.count("*"),
            n_climbing=F.count("above"),
        )
        state = coalesce_for_row_count(state, metrics["size"])
        # In a forest some message reaches its root in every iteration, so no progress means cycles.
        if metrics["n_climbing"] in (0, prev_n_active):
            return state.filter("above IS NULL"), jump_tables
        prev_n_active = metrics["n_climbing"]
