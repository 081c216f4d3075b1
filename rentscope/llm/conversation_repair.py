"""Repairing conversations: the cheapest edits that make user and assistant take turns.

A sound conversation may open with a system turn; then user and assistant turns alternate and the
assistant has the last word. Turns can be kept, given the role that is due, deleted, or inserted
without text. The least cost of the rest of a conversation depends only on whose turn was last, so a
shortest-path (Viterbi) pass from the last turn to the first prices everything, and a pass forward
picks, among the cheapest edits, those whose letters (D, I, K, R) come first in the alphabet.

A conversation may hold a third of all turns. So it is cut into pieces that run side by side, each
from guessed costs after its last turn. Costs from different guesses soon differ by a constant only,
which no choice depends on. Pieces whose guess was wrong by more than a constant run again from what
the next piece found, and stop where the new costs match the old ones. The passes end when no piece
changes; stitched together, the costs are exact. The forward pass joins its pieces in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from rentscope.llm.token_ids import bound_batches
from rentscope.storage import TableStore

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

#: Turns of a piece: 2 to this power at most.
PIECE_BITS = 12

#: The role initial of the last turn, none at the start; which turns may follow, and which role is due.
STATES = ("", "s", "u", "a")
_MAY_FOLLOW = {"": "su", "s": "u", "u": "a", "a": "u"}
_DUE = {"": "u", "s": "u", "u": "a", "a": "u"}
#: Costs after the very last turn, by state: what is still missing is inserted.
_CLOSED = "0,6,3,0"
_CLOSING = {"": "", "s": "IuIa", "u": "Ia", "a": ""}

#: A turn is one letter of a to p: four roles (s, u, a, any other) by four faults.
_ROLES = "suax"
_SOUND, _CUT_OFF, _REPEATED, _BLANK = range(4)


#: What the report calls the faults, from the worst.
_FAULTS = ("blank", "duplicate", "truncated")


def _turn(letter: str) -> tuple[str, int]:
    role, fault = divmod(ord(letter) - ord("a"), 4)
    return _ROLES[role], fault


def _options(after: tuple[int, ...], letter: str, state: str) -> dict[str, tuple[int, str]]:
    """Cost and next state of each edit that takes up a turn, given the costs after it."""
    role, fault = _turn(letter)
    cost = dict(zip(STATES, after, strict=True))
    found = {"D": (cost[state] + DELETE, state)}
    if fault < _REPEATED:
        extra = TRUNCATED if fault == _CUT_OFF else 0
        if role in _MAY_FOLLOW[state]:
            found["K"] = (cost[role] + extra, role)
        found["R"] = (cost[_DUE[state]] + REROLE + extra, _DUE[state])
    return found


@cache
def _before(after: tuple[int, ...], letter: str) -> tuple[int, ...]:
    """Least costs from before a turn, by state, given those after it."""
    least = {state: min(cost for cost, _ in _options(after, letter, state).values()) for state in STATES}
    least["u"], least["a"] = min(least["u"], least["a"] + INSERT), min(least["a"], least["u"] + INSERT)
    return tuple(min(least[state], least[_DUE[state]] + INSERT) for state in STATES)


@cache
def _levelled(costs: tuple[int, ...]) -> tuple[tuple[int, ...], int]:
    """Costs less that of the first state, and that cost: equal results differ by a constant only."""
    return tuple(c - costs[0] for c in costs), costs[0]


@cache
def _edits(after: tuple[int, ...], letter: str, state: str) -> tuple[str, str]:
    """The edits up to and with a turn, each as its letter and the role it leaves, and the state after them."""
    costs, done = dict(zip(STATES, _before(after, letter), strict=True)), ""
    while True:
        options = _options(after, letter, state)
        if options["D"][0] == costs[state]:
            return done + "D-", state
        if costs[_DUE[state]] + INSERT == costs[state]:
            state = _DUE[state]
            done += "I" + state
            continue
        edit = "K" if "K" in options and options["K"][0] == costs[state] else "R"
        return done + edit + options[edit][1], options[edit][1]


def _parsed(costs: str) -> tuple[int, ...]:
    return tuple(map(int, costs.split(",")))


def _backward(turns: str, end: str, old_end: str | None = None, old_begin: str | None = None) -> str:
    """Levelled costs before the first of ``turns``, given those after the last.

    With the costs of an earlier run, this one stops where both agree: from there on, that run was right."""
    now, old = _parsed(end), _parsed(old_end) if old_end else None
    for letter in reversed(turns):
        if now == old:
            return old_begin
        now = _levelled(_before(now, letter))[0]
        old = _levelled(_before(old, letter))[0] if old else None
    return ",".join(map(str, now))


def _forward(turns: str, end: str, state: str) -> tuple[list[str], str, int]:
    """The cheapest edits for each turn from ``state``, the state after them, and the cost that levelling took off."""
    costs, total = [_parsed(end)], 0
    for letter in reversed(turns):
        levelled, off = _levelled(_before(costs[-1], letter))
        costs.append(levelled)
        total += off
    steps = []
    for letter, after in zip(turns, costs[-2::-1], strict=True):
        step, state = _edits(after, letter, state)
        steps.append(step)
    return steps, state, total


@F.pandas_udf(StringType())
def _costs_before(turns: pd.Series, end: pd.Series, old_end: pd.Series, old_begin: pd.Series) -> pd.Series:
    return pd.Series([_backward(*row) for row in zip(turns, end, old_end, old_begin, strict=True)], dtype=object)


@F.pandas_udf(StringType())
def _state_after(turns: pd.Series, end: pd.Series, state: pd.Series) -> pd.Series:
    return pd.Series([_forward(*row)[1] for row in zip(turns, end, state, strict=True)], dtype=object)


def _illegal(turns: str, before: str | None) -> int:
    """Neighbouring turns, the one before the piece included, whose roles may not follow one another."""
    roles = [_turn(letter)[0] for letter in (before or "") + turns]
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))


@F.pandas_udf(StructType([StructField("steps", ArrayType(StringType())),
                         *(StructField(c, LongType()) for c in ("cost", *_FAULTS, "illegal"))]))
def _settled(turns: pd.Series, end: pd.Series, state: pd.Series, last: pd.Series, before: pd.Series) -> pd.DataFrame:
    rows = []
    for piece, costs, start, is_last, previous in zip(turns, end, state, last, before, strict=True):
        steps, state_after, cost = _forward(piece, costs, start)
        if is_last:
            steps[-1] += _CLOSING[state_after]
        faults = [_turn(letter)[1] for letter in piece]
        rows.append((steps, cost, *map(faults.count, (_BLANK, _REPEATED, _CUT_OFF)), _illegal(piece, previous)))
    return pd.DataFrame(rows, columns=["steps", "cost", *_FAULTS, "illegal"])


def _ordered(turns: DataFrame, store: TableStore) -> DataFrame:
    """The turns by conversation, turn, role and text, with ``place``, which rises in that order.

    Turns are dealt out by ranges, so a long conversation spreads over many tasks. Within a task its
    places have no gaps."""
    keys = ["conv_id", "turn", "role", "_start"]
    turns = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    ranged = turns.withColumn("_start", F.left("text", F.lit(50))).repartitionByRange(*keys).sortWithinPartitions(*keys, "text")
    store.overwrite(ranged.drop("_start").withColumn("place", F.monotonically_increasing_id()), "turns")
    return store.read("turns")


#: White space, as a character class and as single characters.
_SPACE, _SPACES = r"\x20\x09-\x0D", " \t\n\x0b\x0c\r"


def _pieces(turns: DataFrame) -> DataFrame:
    """Conversations cut into pieces: their turns as letters, and the places of the pieces beside them."""
    said = F.md5(F.concat_ws("\n", "role", "text").cast("binary"))
    first = turns.groupBy("conv_id", said.alias("said")).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("_first"))
    ending = F.right(F.rtrim("text", F.lit(_SPACES)), F.lit(1))
    fault = (F.when(~F.rlike("text", F.lit(f"[^{_SPACE}]")), _BLANK).when(F.col("_first").isNull(), _REPEATED)
             .when(~ending.isin(".", "!", "?"), _CUT_OFF).otherwise(_SOUND))
    initial = F.left("role", F.lit(1))
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    letters = turns.join(first, "place", "left").select("conv_id", "place", F.char(ord("a") + 4 * role + fault).alias("letter"))
    pieces = (letters.groupBy("conv_id", F.shiftright("place", PIECE_BITS).alias("piece"))
              .agg(F.array_sort(F.collect_list(F.struct("place", "letter"))).alias("turns"))
              .select("conv_id", F.col("turns")[0]["place"].alias("place"), F.array_join("turns.letter", "").alias("turns")))
    along = Window.partitionBy("conv_id").orderBy("place")  # a row for each piece, not for each turn
    return pieces.withColumns({"next_place": F.lead("place").over(along),
                               "before": F.lag(F.right("turns", F.lit(1))).over(along)})


def _stitch(pieces: DataFrame, store: TableStore) -> DataFrame:
    """``pieces`` with ``end``, the costs after their last turn, and ``state``, that before their first one."""
    none = F.lit(None).cast("string")
    now, passes = pieces.withColumn("end", F.lit(_CLOSED)).withColumn("begin", _costs_before("turns", "end", none, none)), 0
    while True:
        store.overwrite(now, f"costs-{passes}")
        now = store.read(f"costs-{passes}")
        following = now.select(F.col("place").alias("next_place"), F.col("begin").alias("_end"))
        linked = now.join(following, "next_place", "left").withColumn("_end", F.coalesce("_end", F.lit(_CLOSED)))
        if linked.filter("_end != end").isEmpty():
            break
        now = linked.withColumn("begin", _costs_before("turns", "_end", "end", "begin")).withColumn("end", F.col("_end")).drop("_end")
        passes += 1

    now, passes = now.drop("begin").withColumn("state", F.lit("")).withColumn("exit", _state_after("turns", "end", "state")), 0
    while True:
        store.overwrite(now, f"states-{passes}")
        now = store.read(f"states-{passes}")
        previous = now.filter("next_place IS NOT NULL").select(F.col("next_place").alias("place"), F.col("exit").alias("_state"))
        linked = now.join(previous, "place", "left").withColumn("_state", F.coalesce("_state", F.lit("")))
        changed = F.col("_state") != F.col("state")
        if linked.filter(changed).isEmpty():
            return now
        again = F.when(changed, _state_after("turns", "end", "_state")).otherwise(F.col("exit"))
        now = linked.withColumn("exit", again).withColumn("state", F.col("_state")).drop("_state")
        passes += 1


def repair_conversations(turns: DataFrame, store: TableStore | None = None) -> tuple[DataFrame, DataFrame]:
    """Repairs ``turns`` (conv_id, turn, role, text); returns the edited turns and a report.

    A conversation's turns run by ``turn`` (nulls first); turns with the same number run by role
    and text. A turn is blank without a visible character,
    a duplicate if its role and text came before, or else truncated if it does not end in a full
    stop, question or exclamation mark. Blank and duplicate turns are deleted; keeping a truncated one
    costs extra. Roles count by their first letter. Null and unknown roles fit nowhere, null texts are
    blank, other columns are ignored, and an empty table gives two empty ones.

    Edited turns: conv_id, place and step (their order), edit (D, I, K or R), role and text; deleted
    turns are listed as they were. Report, a row per conversation: gaps (turn numbers missing between
    the lowest and highest), blank, duplicate, truncated, illegal (neighbours that may not follow one
    another), cost and audit (all edits' letters)."""
    store = store or TableStore.scratch(turns.sparkSession, "conversations")
    stored = _ordered(turns, store)
    store.overwrite(bound_batches(_pieces(stored)), "pieces")
    found = _settled("turns", "end", "state", F.col("next_place").isNull(), "before")
    store.overwrite(_stitch(store.read("pieces"), store).select("conv_id", "place", found.alias("found")).select("conv_id", "place", "found.*"), "edits")
    edits = store.read("edits")

    letters = F.regexp_replace(F.array_join("steps", ""), "(.).", "$1")
    counts = (*_FAULTS, "illegal", "cost")
    report = edits.groupBy("conv_id").agg(
        *(F.sum(c).alias(c) for c in counts),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", letters.alias("letters")))), lambda p: p["letters"]), "").alias("audit"))
    numbers = stored.groupBy(F.col("conv_id").alias("_conv")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    report = report.join(numbers, F.col("conv_id").eqNullSafe(F.col("_conv"))).select("conv_id", "gaps", *counts, "audit")

    steps = (edits.select("place", F.posexplode("steps").alias("_at", "_steps"))
             .select((F.col("place") + F.col("_at")).alias("place"), F.posexplode(F.regexp_extract_all("_steps", F.lit(".."), F.lit(0))).alias("step", "_edit")))
    edit, given = F.left("_edit", F.lit(1)), F.when(F.right("_edit", F.lit(1)) == "u", "user").otherwise("assistant")
    edited = stored.join(steps, "place").select(
        "conv_id", "place", "step", edit.alias("edit"), F.when(edit.isin("I", "R"), given).otherwise(F.col("role")).alias("role"),
        F.when(edit == "I", "").otherwise(F.col("text")).alias("text"))
    return edited, report


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows that come by conversation and in order: a checksum for each conversation, built up row by row."""
    now, digest = None, None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            line = f"{row['role']}:{row['text']}".encode()
            if digest is None or row["conv_id"] != now:
                if digest is not None:
                    done.append((now, digest.hexdigest()))
                now, digest = row["conv_id"], hashlib.sha256(line)
            else:
                digest.update(b"\n" + line)
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], batch.column("conv_id").type), pa.array([d[1] for d in done], pa.string())],
                                         ["conv_id", "sha256"])
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([now], batch.column("conv_id").type), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])


def conversation_checksums(edited: DataFrame) -> DataFrame:
    """``sha256`` per conv_id over its repaired turns, as ``role:text`` lines; conversations without any are left out.

    A checksum needs its conversation's turns in order, so one task reads them all, but holds a batch at a time."""
    kept = edited.filter("edit != 'D'").select("conv_id", "place", "step", "role", "text")
    kind = edited.schema["conv_id"].dataType.simpleString()
    return (bound_batches(kept).repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
            .mapInArrow(_digests, f"conv_id {kind}, sha256 string"))


def repair_report(turns: DataFrame) -> DataFrame:
    """The report of ``repair_conversations`` with ``repaired_sha256``, the checksum of each repaired conversation."""
    edited, report = repair_conversations(turns)
    nothing = hashlib.sha256(b"").hexdigest()
    sums = conversation_checksums(edited).select(F.col("conv_id").alias("_conv"), "sha256")
    return (report.join(sums, F.col("conv_id").eqNullSafe(F.col("_conv")), "left")
            .withColumn("repaired_sha256", F.coalesce("sha256", F.lit(nothing))).drop("_conv", "sha256"))
