"""Convert email and forum threads with quoted replies into conversations for chat training.

Quotes are parsed by nesting level. Their lines and sentences are normalised, hashed and matched to their
source messages to determine each message's parent. The reply trees are then ordered depth first, with the
quotes removed. No step loads a whole conversation into memory, so conversations can be of any length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverledger.execution import LookupTable, materialize
from riverledger.llm.columns import bind_once, null_safe_join_key, sanitize_text
from riverledger.operators import paths
from riverledger.operators.running import with_running_aggregate
from riverledger.operators.salting import salted_join

# ChatML format string for one message. Takes the role and the text.
CHAT_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"

# Number of turns per window bucket when ordering the messages of a conversation.
TURN_BUCKET = 4096

_QUOTE_MARKER_PATTERN = r"^[ \t]{0,3}>[> \t]*"
_BEFORE_FENCE_PATTERN = r"\r?\n(?= {0,3}```[^`\n]*(?:\n|\z))"
_ATTRIBUTION_PATTERN = (
    r"(?iu)(?:wrote|writes|said|schrieb.{0,80}|a écrit|escribió) ?:\s*$"
)
_SENTENCE_END_PATTERN = r"(?<=[.!?])\s+"
_MESSAGE_KEYS = ["thread", "number"]


def parse_quotes(text: Column) -> Column:
    """Split a text into ordered passages, each with its quote `level` and its `text` without quote markers.

    Unquoted text and everything inside code fences is level 0. Attribution lines such as "Kim wrote:" are dropped
    when they precede a deeper level.
    """

    def parse_line(line: Column) -> Column:
        level = F.regexp_count(
            F.regexp_extract(line, _QUOTE_MARKER_PATTERN, 0), F.lit(">")
        )
        return F.struct(
            level.alias("level"),
            F.regexp_replace(line, _QUOTE_MARKER_PATTERN, "").alias("text"),
        )

    def parse_segment(segment: Column, segment_index: Column) -> Column:
        def parse_segment_line(line: Column) -> Column:
            code_line = F.struct(F.lit(0).alias("level"), line.alias("text"))
            return F.when(segment_index % 2 == 0, parse_line(line)).otherwise(code_line)

        return F.transform(F.split(segment, r"\r?\n"), parse_segment_line)

    def drop_attributions(lines: Column) -> Column:
        def is_attribution(line: Column, i: Column) -> Column:
            next_line = F.get(
                lines,
                i + F.when(F.trim(F.get(lines, i + 1)["text"]) == "", 2).otherwise(1),
            )
            return F.coalesce(next_line["level"] > line["level"], F.lit(False)) & line[
                "text"
            ].rlike(_ATTRIBUTION_PATTERN)

        return F.filter(lines, lambda line, i: ~is_attribution(line, i))

    def group_into_passages(lines: Column) -> Column:
        def find_boundaries(offset: int) -> Column:
            def get_boundary_index(line: Column, i: Column) -> Column:
                return F.when(
                    ~line["level"].eqNullSafe(F.get(lines, i + offset)["level"]), i
                )

            return F.array_compact(F.transform(lines, get_boundary_index))

        def build_passage(first: Column, last: Column) -> Column:
            passage_text = F.concat_ws(
                "\n", F.transform(F.sequence(first, last), lambda i: lines[i]["text"])
            )
            return F.struct(
                lines[first]["level"].alias("level"), passage_text.alias("text")
            )

        return F.zip_with(find_boundaries(-1), find_boundaries(1), build_passage)

    # Prepend an empty line so that fenced code segments have odd indexes even if the text starts with a fence.
    padded_lines = F.flatten(
        F.transform(
            F.split(F.concat(F.lit("\n"), text), _BEFORE_FENCE_PATTERN), parse_segment
        )
    )
    return bind_once(
        bind_once(F.filter(padded_lines, lambda _, i: i > 0), drop_attributions),
        group_into_passages,
    )


def _hash_sentences_and_lines(passage: Column) -> Column:
    """Return the `hash` and `length` of each distinct sentence and line, normalised to lowercase letters and digits.

    Sentences still match after an email client rewraps the text, and lines still match when a quote ends mid-sentence.
    """
    fragments = F.concat(
        F.split(passage, _SENTENCE_END_PATTERN), F.split(passage, "\n")
    )
    normalised = F.transform(
        fragments,
        lambda fragment: F.regexp_replace(F.lower(fragment), r"[^\p{L}\p{N}]+", ""),
    )
    return F.transform(
        F.array_remove(F.array_distinct(normalised), ""),
        lambda fragment: F.struct(
            F.xxhash64(fragment).alias("hash"), F.length(fragment).alias("length")
        ),
    )


def _number_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages, parse their `passages` and assign a zero-based `number` within each `thread`."""
    deduplicated = messages.select(
        "conv_id", F.col("turn").cast("long"), "role", sanitize_text()
    ).distinct()
    bucket = F.expr(
        f"struct(turn IS NULL AS last, coalesce(turn div {TURN_BUCKET}, xxhash64(text) % 1024) AS range)"
    )
    numbered = with_running_aggregate(
        deduplicated.withColumn("thread", null_safe_join_key("conv_id")),
        "number",
        F.sum,
        F.lit(1),
        keys=["thread"],
        bucket=bucket,
        order=["turn", "role", "text"],
    )
    return (
        numbered.fillna(0, "number")
        .withColumn("passages", parse_quotes(F.col("text")))
        .drop("text")
    )


def _resolve_quoted_messages(numbered: DataFrame) -> DataFrame:
    """Return the parent message number as `quoted` for each message with a quote that matches an earlier message.

    The parent is the source of the most text at the shallowest matched quote level. A sentence that appears in several
    earlier messages is attributed to the latest one, and ties between sources also go to the latest.
    """
    fragments = materialize(
        numbered.selectExpr(*_MESSAGE_KEYS, "inline(passages)").select(
            *_MESSAGE_KEYS, "level", F.inline(_hash_sentences_and_lines(F.col("text")))
        )
    )
    with_origin = with_running_aggregate(
        fragments.withColumn("is_own", F.col("level") == 0),
        "origin",
        F.max,
        F.when(F.col("is_own"), F.col("number")),
        keys=["thread", "hash"],
        bucket=F.floor(F.col("number") / TURN_BUCKET),
        order=["number", "is_own"],
    )
    return (
        with_origin.filter("NOT is_own AND origin IS NOT NULL")
        .groupBy(*_MESSAGE_KEYS, "level", "origin")
        .agg(F.sum("length").alias("length"))
        .groupBy(*_MESSAGE_KEYS)
        .agg(F.expr("max(struct(-level, length, origin)).origin AS quoted"))
    )


def _order_depth_first(replies: DataFrame) -> DataFrame:
    """Compute each message's `position` and `depth` in a pre-order traversal that visits earlier replies first.

    Builds an Euler tour with an enter step and an exit step per message. Each step's predecessor depends only on
    adjacent messages in the tree, and `paths.follow_paths` counts the enter steps back to the start of the tour.
    """
    number = F.col("number")
    sibling_keys = ["thread", "parent"]
    bucket = F.floor(number / TURN_BUCKET)
    siblings = with_running_aggregate(
        replies,
        "sibling",
        F.max,
        number,
        keys=sibling_keys,
        bucket=bucket,
        order=["number"],
    )
    last_replies = replies.groupBy("thread", F.col("parent").alias("number")).agg(
        F.max("number").alias("last_reply")
    )
    prev_step_sql = "if(leaves, coalesce(2 * last_reply + 1, 2 * number), coalesce(2 * sibling + 1, 2 * parent))"
    tour_steps = (
        siblings.join(last_replies, _MESSAGE_KEYS, "left")
        .selectExpr("*", "explode(array(false, true)) AS leaves")
        .selectExpr(
            "struct(thread, 2 * number + int(leaves) AS move) AS node",
            f"if({prev_step_sql} IS NULL, null, struct(thread, {prev_step_sql} AS move)) AS next",
            "bigint(NOT leaves) AS entered",
        )
    )
    return (
        paths.follow_paths(materialize(tour_steps), ["entered"])
        .filter("node.move % 2 = 0")
        .selectExpr(
            "node.thread",
            "node.move div 2 AS number",
            "entered - 1 AS position",
            "2 * entered - length - 1 AS depth",
        )
    )


def link_replies(messages: DataFrame) -> DataFrame:
    """Strip quotes from each message's `text` and add its `parent` and its `position` and `depth` in the reply tree.

    `messages` must have `conv_id`, `turn`, `role` and `text`. `number` is the message's zero-based index in turn order.
    `parent` is the number of the quoted message, in which case `linked` is true, or otherwise of the previous
    message. `quote_depth` is the deepest quote level. If none of a message's quotes match an earlier message in
    the conversation, they are treated as external and kept in the text.

    Duplicate rows are dropped. Messages with the same turn are ordered by role and text, and null turns sort
    last. Null text is treated as empty, and text is never truncated. Null conversation ids form a single
    conversation. Empty input returns an empty result. Other columns are ignored, regardless of their names.
    """
    numbered = materialize(_number_messages(messages))
    replies = materialize(
        numbered.select(*_MESSAGE_KEYS)
        .join(_resolve_quoted_messages(numbered), _MESSAGE_KEYS, "left")
        .selectExpr(
            *_MESSAGE_KEYS,
            "coalesce(quoted, nullif(number - 1, -1)) AS parent",
            "quoted IS NOT NULL AS linked",
        )
    )
    retained_passages_sql = """transform(filter(passages, passage -> passage.level = 0 OR NOT linked),
        passage -> regexp_replace(btrim(passage.text, '\\n'), '(?md)^', repeat('> ', passage.level)))"""
    return numbered.join(
        replies.join(_order_depth_first(replies), _MESSAGE_KEYS), _MESSAGE_KEYS
    ).selectExpr(
        "conv_id",
        "turn",
        "role",
        f"concat_ws('\\n', array_remove({retained_passages_sql}, '')) AS text",
        "position",
        "depth",
        "number",
        "parent",
        "linked",
        "array_max(passages.level) AS quote_depth",
    )


def format_conversations(
    linked_messages: DataFrame,
    messages_per_part: int = 256,
    template: str = CHAT_TEMPLATE,
) -> DataFrame:
    """Format the output of `link_replies` as one `text` per conversation `branch`, with its `turns` in reply order.

    Within a row, each message replies to the previous one. A second reply to a message therefore starts a new branch,
    which repeats the parent as context but excludes it from the counts. Branch numbers increase but are not consecutive.
    Branches deeper than `messages_per_part` are split into multiple rows, numbered by `part`. Messages that contain only
    matched quotes appear in `turns` but not in `text`. A null role is formatted as `unknown`.
    """
    formatted_text = F.when(
        F.col("text") != "",
        F.format_string(template, F.coalesce("role", F.lit("unknown")), "text"),
    )
    group_cols = {
        "branch": F.expr("position - depth"),
        "part": F.expr(f"depth div {messages_per_part}"),
    }
    messages = materialize(
        linked_messages.withColumns(
            {
                "text": formatted_text,
                "thread": null_safe_join_key("conv_id"),
                **group_cols,
            }
        )
    )
    parent_refs = materialize(
        messages.filter("branch > 0 OR part > 0")
        .groupBy("thread", *group_cols)
        .agg(F.expr("min_by(parent, depth) AS number"))
    )
    parents = messages.join(
        LookupTable(parent_refs.select(_MESSAGE_KEYS).distinct()).for_join(),
        _MESSAGE_KEYS,
        "left_semi",
    )
    context_messages = salted_join(
        parent_refs, parents.drop(*group_cols, "linked"), _MESSAGE_KEYS, spread="branch"
    )
    return (
        messages.unionByName(context_messages, allowMissingColumns=True)
        .groupBy("conv_id", *group_cols)
        .agg(
            F.count("linked").alias("n_messages"),
            F.count_if("linked").alias("n_linked"),
            F.sort_array(F.collect_list(F.struct("position", "turn", "text"))).alias(
                "messages"
            ),
        )
        .selectExpr(
            "*", "messages.turn AS turns", "concat_ws('', messages.text) AS text"
        )
        .drop("messages")
    )
