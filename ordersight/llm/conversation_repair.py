"""Repair of conversations whose rows were lost, emptied, cut, repeated or given the wrong role.

A sound conversation is empty, or an optional system row followed by user and assistant in turns.
Rows are kept, given another role, deleted, or inserted, as cheaply as possible; of equally cheap
ways that with the least string of initials is taken (D, I, K, R), so results are repeatable.

The cheapest costs are found from the end: what remains to be paid depends only on the role that
stands last. For every row and last role that gives the least edits and the role after them. These
pointers are doubled until they span the conversation, which tells the path from its start.
Only a letter for each row meets in one place; the texts stay in blocks of turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersight.llm.saved import saved

#: Rows are handled in blocks of 2 to this power turns.
BLOCK_BITS = 10
SPACES = " \t\n\x0b\x0c\r"
CHANGE_ROLE, DELETE, INSERT, KEEP_TRUNCATED = 2, 3, 2, 1

#: Rows are coded as 4 * role + fault.
ROLES = "sua"
FAULTS = ("", "blank", "duplicate", "truncated")
#: What stands last: nothing, a system, a user or an assistant row. ``FOLLOWS`` is what may come next if it is new.
FOLLOWS = (2, 2, 3, 2)
KEEPS = {(0, 0): 1, (0, 1): 2, (1, 1): 2, (2, 2): 3, (3, 1): 2}
NAMES = (None, "system", "user", "assistant")
_START = -(2**63)
_PARTS = pa.list_(pa.struct({"part": pa.int64(), "offset": pa.int64(), "letters": pa.string(), "ends": pa.bool_()}))


def _edits(after: tuple[int, ...], code: int | None) -> tuple[list[int], list[tuple[str, tuple[int, ...], int]]]:
    """Cost from each last role on, and the least edits up to and with this row that reach it.

    ``after`` has the costs behind the row. Edits are their initials, the roles they write (0 if
    the row keeps its own or goes), and the role that stands last then. Without a row, the
    conversation ends here.
    """
    ways: list[dict] = [{} for _ in FOLLOWS]
    for last, follows in enumerate(FOLLOWS):
        if code is None:
            if last in (0, 3):
                ways[last][""] = (0, (), last)
            continue
        ways[last]["D"] = (DELETE + after[last], (0,), last)
        role, fault = divmod(code, 4)
        if FAULTS[fault] not in ("blank", "duplicate"):
            extra = KEEP_TRUNCATED * (FAULTS[fault] == "truncated")
            ways[last]["R"] = (CHANGE_ROLE + extra + after[follows], (follows,), follows)
            if (last, role) in KEEPS:
                kept = KEEPS[last, role]
                ways[last]["K"] = (extra + after[kept], (0,), kept)
    for _ in range(2):  # two insertions in a row are the most that can pay
        ways = [own | {"I" + k: (INSERT + cost, (follows, *roles), end) for k, (cost, roles, end) in ways[follows].items()
                       if len(k) < 3} for own, follows in zip(ways, FOLLOWS)]
    best = [min((cost, k, roles, end) for k, (cost, roles, end) in own.items()) for own in ways]
    return [b[0] for b in best], [b[1:] for b in best]


@cache
def _tables() -> tuple[list[list[int]], np.ndarray, list[list[int]], list[tuple[str, tuple[int, ...]]], np.ndarray, list[tuple[int, ...]]]:
    """All that can lie behind a row, as numbers.

    Costs count from the least of them, which leaves few cases. For each case and code: the case
    before that row, the role last after it, the cost added, and the edits as places in a list.
    """
    costs, arcs = _edits((0, 0, 0, 0), None)
    cases, edits = [tuple(costs)], []

    def place(found: list[tuple[str, tuple[int, ...], int]]) -> list[int]:
        for initials, roles, _ in found:
            if (initials, roles) not in edits:
                edits.append((initials, roles))
        return [edits.index(x[:2]) for x in found]

    endings = place(arcs)
    before, ends, added, chosen = [], [], [], []
    for case in cases:  # grows while it is read
        rows = [_edits(case, code) for code in range(16)]
        moved = [tuple(c - min(costs) for c in costs) for costs, _ in rows]
        cases += [x for x in dict.fromkeys(moved) if x not in cases]
        before.append([cases.index(x) for x in moved])
        added.append([min(costs) for costs, _ in rows])
        ends.append([[x[2] for x in arcs] for _, arcs in rows])
        chosen.append([place(arcs) for _, arcs in rows])
    return before, np.array(ends, dtype=np.uint8), added, edits, np.array([*chosen, [endings] * 16], dtype=np.uint8), cases


def _last_roles(ends: np.ndarray, first: np.ndarray) -> np.ndarray:
    """What stands last before each row, by doubling the span of the pointers ``ends``.

    ``first`` marks the first row of each conversation, where nothing stands.
    """
    # A pointer spans the rows from some row up to its own; at a first row it forgets what was before.
    spans = np.vstack([np.zeros((1, 4), np.uint8), ends[:-1]])
    spans[first] = 0
    step = 1
    while step < len(spans) and (spans != spans[:, :1]).any():
        spans[step:] = np.take_along_axis(spans[step:], spans[:-step], axis=1)
        step *= 2
    return spans[:, 0]


def cheapest_edits(conversations: list[str]) -> Iterator[tuple[int, str, str]]:
    """Cost, initials of the edits, and for each row and the end a letter that tells its edits.

    Conversations are strings with a hexadecimal code for each row; ``edits_of`` explains the letters.
    """
    before, ends, added, edits, chosen, cases = _tables()
    codes = np.frombuffer("".join(conversations).encode(), np.uint8)
    codes = np.where(codes > 57, codes - 87, codes - 48).astype(np.uint8)
    behind, totals, at = np.zeros(len(codes), np.uint8), [], len(codes)
    for text in reversed(conversations):
        case, total = 0, 0
        for code in reversed(codes[at - len(text):at].tolist()):
            at -= 1
            behind[at] = case
            total += added[case][code]
            case = before[case][code]
        totals.append(total + cases[case][0])
    bounds = np.cumsum([0, *map(len, conversations)])
    first = np.zeros(len(codes), dtype=bool)
    first[bounds[:-1][np.diff(bounds) > 0]] = True
    pointers = ends[behind, codes]
    last = _last_roles(pointers, first) if len(codes) else codes
    own = chosen[behind, codes, last]
    for number, total in enumerate(reversed(totals)):
        low, high = bounds[number:number + 2]
        final = pointers[high - 1, last[high - 1]] if high > low else 0
        places = [*own[low:high].tolist(), int(chosen[-1, 0, final])]
        yield total, "".join(edits[p][0] for p in places), "".join(chr(48 + p) for p in places)


def _edit_lists() -> Column:
    """For each letter's place: the list of (initial, role written)."""
    return F.array(*(F.array(*(F.struct(F.lit(k).alias("edit"), F.lit(NAMES[r]).cast("string").alias("role"))
                               for k, r in zip(initials, roles))).cast("array<struct<edit:string,role:string>>")
                     for initials, roles in _tables()[3]))


def _ordered(rows: DataFrame) -> DataFrame:
    """Rows with what puts them in order: their turn (null first), role and the text's digest."""
    return rows.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")) \
        .withColumns({"place": F.coalesce(F.col("turn").cast("long"), F.lit(_START)), "digest": F.unhex(F.sha2("text", 256))}) \
        .withColumn("block", F.shiftright("place", BLOCK_BITS))


def _coded_blocks(ordered: DataFrame) -> DataFrame:
    """Each block of a conversation as a string of row codes."""
    ending = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    facts = saved(ordered.select("conv_id", "turn", "place", "block", "role", "digest", (ending == "").alias("blank"),
                                 (~ending.isin(".", "!", "?")).alias("truncated")), "conversation_rows")
    # A text is repeated if its first turn is another one, or if it follows itself within the turn.
    # The join has the turn in its key, so a text that fills a conversation is no hot key.
    keys = ["conv_id", "role", "digest", "place"]
    firsts = facts.groupBy(keys[:3]).agg(F.min("place").alias("place")).toDF(*(f"first_{c}" for c in keys))
    marked = facts.join(firsts, [F.col(c).eqNullSafe(F.col(f"first_{c}")) for c in keys], "left") \
        .withColumn("fresh", F.col("first_digest").isNotNull())
    rows = marked.groupBy("conv_id", "block").agg(
        F.sort_array(F.collect_list(F.struct("place", "role", "digest", "fresh", "blank", "truncated"))).alias("rows"),
        F.count_distinct("turn").alias("turns"), F.min("turn").alias("low"), F.max("turn").alias("high"))

    def code(row: Column, i: Column) -> Column:
        before = F.get("rows", i - 1)
        again = (before["place"] == row["place"]) & (before["role"] == row["role"]) & (before["digest"] == row["digest"])
        fault = F.when(row["blank"], 1).when(~row["fresh"] | F.coalesce(again, F.lit(False)), 2).when(row["truncated"], 3).otherwise(0)
        role = F.coalesce(*(F.when(F.left(row["role"], F.lit(1)) == r, i) for i, r in enumerate(ROLES)), F.lit(3))
        return F.lower(F.hex((4 * role + fault).cast("long")))

    return rows.select("conv_id", "block", F.array_join(F.transform("rows", code), "").alias("codes"), "turns", "low", "high")


def plan_repairs(ordered: DataFrame) -> DataFrame:
    """One row for each conversation with its faults, the cheapest edits, and their letters by block."""
    whole = _coded_blocks(ordered).groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("block", "codes"))).alias("blocks"), F.sum("turns").alias("turns"),
        F.min("low").alias("low"), F.max("high").alias("high")) \
        .select("conv_id", F.array_join("blocks.codes", "").alias("codes"),
                F.coalesce(F.col("high") - F.col("low") + 1 - F.col("turns"), F.lit(0)).cast("long").alias("gaps"),
                F.transform("blocks", lambda b: F.struct(b["block"].alias("block"), F.length(b["codes"]).alias("size"))).alias("blocks"))

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cost, audit, parts = [], [], []
            for blocks, (total, initials, letters) in zip(batch.column("blocks").to_pylist(),
                                                          cheapest_edits(batch.column("codes").to_pylist())):
                cost.append(total)
                audit.append(initials)
                ends = np.cumsum([b["size"] for b in blocks]).tolist()
                # A part has one letter more than rows: that of the row behind it, or of the conversation's end.
                parts.append([{"part": b["block"], "offset": end - b["size"], "letters": letters[end - b["size"]:end + 1],
                               "ends": end == ends[-1]} for b, end in zip(blocks, ends)])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(cost, pa.int64()), pa.array(audit, pa.string()), pa.array(parts, _PARTS)],
                [*kept, "cost", "audit", "parts"])

    kept = ["conv_id", "codes", "gaps"]
    fields = ", ".join(f"{c} {whole.schema[c].dataType.simpleString()}" for c in kept)
    return saved(whole.mapInArrow(plan, f"{fields}, cost long, audit string, "
                                        "parts array<struct<part:long,offset:long,letters:string,ends:boolean>>"), "conversation_plans")


def repaired_rows(ordered: DataFrame, plans: DataFrame) -> DataFrame:
    """The rows of the repaired conversations in the order of ``line``, each with its edit.

    Deleted rows are left out; inserted ones have an empty text and no turn.
    """
    parts = plans.select(F.col("conv_id").alias("of"), F.explode("parts").alias("p")).select("of", "p.*")
    inside = Window.partitionBy("conv_id", "block").orderBy("place", "role", "digest")
    numbered = ordered.withColumn("row", F.row_number().over(inside))
    joined = numbered.join(parts, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("block") == F.col("part")))
    lists, none = _edit_lists(), F.array().cast("array<struct<edit:string,role:string>>")

    def edits(place: Column) -> Column:
        return F.element_at(lists, F.ascii(F.substring("letters", place, F.lit(1))) - 47)

    last = F.col("ends") & (F.col("row") + 1 == F.length("letters"))
    steps = joined.select("conv_id", "turn", "role", "text", (F.col("offset") + F.col("row")).cast("long").alias("at"),
                          F.posexplode(F.concat(edits(F.col("row")), F.when(last, edits(F.col("row") + 1)).otherwise(none))).alias("step", "e"))
    own = F.col("e.edit") != "I"
    return steps.filter("e.edit != 'D'").select(
        "conv_id", (F.col("at") * 8 + F.col("step")).alias("line"), F.col("e.edit").alias("edit"), F.when(own, F.col("turn")).alias("turn"),
        F.coalesce("e.role", "role").alias("role"), F.when(own, F.col("text")).otherwise("").alias("text"))


def text_digests(rows: DataFrame) -> DataFrame:
    """SHA-256 of each conversation written as ``role:text`` lines, taken row by row in order."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, key, state = ["conv_id", "sha256"], None, None
        kind = None
        for batch in batches:
            kind, done = batch.schema.field("conv_id").type, []
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if state is None or conv != key:
                    if state is not None:
                        done.append((key, state.hexdigest()))
                    key, state = conv, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], kind), pa.array([d[1] for d in done])], names)
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([key], kind), pa.array([state.hexdigest()])], names)

    kind = rows.schema["conv_id"].dataType.simpleString()
    return rows.select("conv_id", "line", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "line") \
        .mapInArrow(digests, f"conv_id {kind}, sha256 string")


def repair_report(rows: DataFrame) -> DataFrame:
    """Faults of each conversation, the cost and initials of its repair, and the repaired text's digest.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Null roles and
    texts count as empty, rows without a turn come first, and rows of the same turn go by role and
    text digest. A row has one fault at most: it is blank, or repeats role and text of an earlier
    one, or its last character ends no sentence. Rows with a null ``conv_id`` form one conversation.
    An empty table gives no rows.
    """
    ordered = _ordered(rows)
    plans = plan_repairs(ordered)
    digests = text_digests(repaired_rows(ordered, plans)).withColumnRenamed("conv_id", "of")
    codes = F.col("codes")

    def faults(fault: int) -> Column:
        return F.length(F.regexp_replace(codes, f"[^{''.join(f'{4 * role + fault:x}' for role in range(4))}]", "")).cast("long")

    roles = F.translate(codes, "0123456789abcdef", "ssssuuuuaaaaxxxx")
    legal = F.regexp_count(roles, F.lit("s(?=u)|u(?=a)|a(?=u)"))
    return plans.join(digests, plans["conv_id"].eqNullSafe(digests["of"]), "left").select(
        "conv_id", "gaps", *(faults(i).alias(name) for i, name in enumerate(FAULTS) if name),
        (F.length(codes) - 1 - legal).cast("long").alias("illegal"), "cost", "audit",
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
