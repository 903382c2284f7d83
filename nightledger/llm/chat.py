"""Turning the event log of a chat service into training examples, with built-in functions only.

A log has one row per event: ``conv_id``, ``turn`` and ``message_id`` name the message, ``seq`` orders its events,
and ``kind`` says what happens to it.

==============  =========================================================
``message``     it starts, with its ``role`` and the ``text`` so far
``delta``       ``text`` is appended
``edit``        ``text`` replaces all that it said
``regenerate``  it is emptied, to be streamed again
``delete``      it is withdrawn, unless a later event starts it anew
==============  =========================================================
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    expr,
    floor,
    isnotnull,
    length,
    lit,
    pmod,
    regexp_replace,
    row_number,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
    xxhash64,
)

from nightledger.scaling import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TURNS_PER_PART = 256
# A part with more events than this is thinned out before they meet in one task.
SKEW_THRESHOLD_EVENTS = 100_000

_RESET_EVENT_TYPES = ("message", "edit", "regenerate", "delete")
_PART_KEYS = ("conv_id", "part")
_MESSAGE_KEYS = (*_PART_KEYS, "turn", "message_id")
_NUM_BUCKETS = 1 << 18


def escape(text: Column) -> Column:
    """Put one more backslash between every ``<`` and ``|``, so that no text can hold a control string."""
    return regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    """The reverse of :func:`escape`."""
    return regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def turns_to_events(turns: DataFrame) -> DataFrame:
    """A table of finished turns as a log. Rows that share a turn are all kept, ordered by role and text.

    Only the keys are shuffled unless some repeat.
    """
    message_id = lit(1)
    if not turns.groupBy("conv_id", "turn").count().filter("count > 1").isEmpty():
        message_id = row_number().over(
            Window.partitionBy("conv_id", "turn").orderBy("role", "text")
        )
    event = {"message_id": message_id, "seq": lit(0), "kind": lit("message")}
    return turns.select("conv_id", "turn", "role", "text").withColumns(event)


def turn_to_part(turns_per_part: int = TURNS_PER_PART) -> Column:
    """The part of its conversation that a ``turn`` lies in. Parts keep an endless conversation out of one task."""
    return floor(col("turn") / turns_per_part)


def _compact_events(log: DataFrame) -> DataFrame:
    """Keep each delta once, and only the last reset of each message and role. This starts before the shuffle."""
    event = struct("seq", "kind", "text")
    alike = log.groupBy(
        *_MESSAGE_KEYS, "role", when(col("kind") == "delta", event).alias("delta")
    )
    return alike.agg(F.max(event).alias("event")).select(
        *_MESSAGE_KEYS, "role", "event.*"
    )


def _compact_skewed_parts(log: DataFrame, busy_events: int) -> DataFrame:
    """Apply :func:`_thin_out` to the parts with many events, so that no other text is shuffled twice.

    Busy parts are known by a hash bucket, which bounds their list.
    """
    bucket = pmod(xxhash64(*_PART_KEYS), lit(_NUM_BUCKETS)).alias("bucket")
    busy = materialize(
        log.groupBy(*_PART_KEYS)
        .count()
        .filter(col("count") > busy_events)
        .select(bucket)
        .distinct()
    )
    if busy.isEmpty():
        return log
    bucketed = log.select("*", bucket)
    calm = bucketed.join(broadcast(busy), "bucket", "left_anti").drop("bucket")
    return calm.unionByName(
        _compact_events(bucketed.join(broadcast(busy), "bucket", "left_semi"))
    )


def reconstruct_messages(
    events: DataFrame,
    turns_per_part: int = TURNS_PER_PART,
    busy_events: int = SKEW_THRESHOLD_EVENTS,
) -> DataFrame:
    """The final messages of a log: ``conv_id``, ``part``, ``turn``, ``message_id``, ``role`` and ``text``.

    A message is its last reset followed by the later deltas in sequence. The log is shuffled once, by conversation
    and part, and only what ends up in a message is ever gathered, however long its history. A part with more than
    ``busy_events`` events first loses its earlier resets and repeated deliveries, which does not alter the result.

    A null text or role is empty, a null key is a key like any other, and a null ``seq`` comes first. An event that
    was delivered twice counts once. Among events of equal ``seq``, resets come before deltas, and then kind and text
    decide. Events of unknown kind and other columns are ignored, and no rows give no rows.
    """
    text = coalesce(when(col("kind") != "regenerate", col("text")), lit(""))
    log = events.filter(col("kind").isin("delta", *_RESET_EVENT_TYPES)).withColumn(
        "part", turn_to_part(turns_per_part)
    )
    log = _compact_skewed_parts(
        log.select(*_MESSAGE_KEYS, "role", "seq", "kind", text.alias("text")),
        busy_events,
    )

    event = struct("seq", "kind", "text")
    is_delta = col("kind") == "delta"
    since = F.max(when(~is_delta, col("seq"))).over(Window.partitionBy(*_MESSAGE_KEYS))
    is_live_delta = is_delta & expr("since IS NULL OR seq >= since")
    reset = F.max(when(~is_delta, event))
    deltas = sort_array(collect_set(when(is_live_delta, event)))
    histories = (
        log.repartition(*_PART_KEYS).withColumn("since", since).groupBy(*_MESSAGE_KEYS)
    )
    messages = histories.agg(
        coalesce(
            F.max(when(isnotnull("role"), struct("seq", "role")))["role"], lit("")
        ).alias("role"),
        concat_ws("", reset["text"], deltas["text"]).alias("text"),
        reset["kind"].eqNullSafe("delete").alias("is_deleted"),
    )
    return messages.filter("NOT is_deleted").drop("is_deleted")


def render_chatml(messages: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """Lay final messages out as ``<|im_start|>role``, a line feed, the text, ``<|im_end|>`` and a line feed.

    Returns ``conv_id``, ``part``, ``text`` and ``loss_spans``: the ``start`` (from 0) and ``length``, in code
    points, of every text of ``loss_role``. The texts of a conversation's parts add up to the whole. Texts of any
    length are kept whole and escaped; roles are percent-encoded. Null turns come first, and messages of one turn
    follow their ids. The result of :func:`fold_events` is not shuffled again.
    """
    header = concat(lit(TURN_START), url_encode("role"), lit("\n"))
    turns = messages.select(
        *_PART_KEYS,
        struct("turn", "message_id").alias("place"),
        concat(header, escape(col("text")), lit(TURN_END)).alias("rendered"),
        length(header).alias("n_header"),
        (col("role") == loss_role).alias("has_loss"),
    ).withColumn("n_chars", length("rendered"))
    before = (
        Window.partitionBy(*_PART_KEYS)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    span = struct(
        (coalesce(F.sum("n_chars").over(before), lit(0)) + col("n_header"))
        .cast("int")
        .alias("start"),
        (col("n_chars") - col("n_header") - len(TURN_END)).alias("length"),
    )
    parts = turns.withColumn("span", span).groupBy(*_PART_KEYS)
    return parts.agg(
        concat_ws(
            "", sort_array(collect_list(struct("place", "rendered")))["rendered"]
        ).alias("text"),
        sort_array(collect_list(when(col("has_loss"), col("span")))).alias(
            "loss_spans"
        ),
    )


def format_chat_log(
    events: DataFrame,
    loss_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Training examples from a log: :func:`fold_events`, then :func:`render`."""
    return render_chatml(reconstruct_messages(events, turns_per_part), loss_role)


def parse_turns(text: Column) -> Column:
    """The ``role`` and the original ``text`` of every turn of a rendered text."""

    def read(turn: Column) -> Column:
        role = substring_index(turn, "\n", 1)
        body = substring(
            turn, length(role) + 2, length(turn) - length(role) - 1 - len(TURN_END)
        )
        return struct(url_decode(role).alias("role"), unescape(body).alias("text"))

    return transform(array_remove(split(text, re.escape(TURN_START)), ""), read)


def extract_loss_texts(text: Column, loss_spans: Column) -> Column:
    """The original texts under the loss mask of a rendered text."""
    return transform(
        loss_spans,
        lambda span: unescape(substring(text, span["start"] + 1, span["length"])),
    )
