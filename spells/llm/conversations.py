"""Repair of conversations whose turns were dropped, emptied, repeated, cut short or given the wrong role.

A repaired conversation is empty or runs user, assistant, user, assistant, perhaps
after one system turn.  The cheapest edits are found by going back from the end
and keeping, for every turn and every state of the output, the cost of what
follows.  Of the edits that are equally cheap the alphabetically least are taken:
each of them is ranked by the 1, 2, 4, 8 … edits from it on, and pointers that
double their reach in the same way then give the whole list.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spells.llm.staging import staged, strings

#: What the output ends with so far; the first also stands for any other role of a turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ROLE_OF_INITIAL = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ROLE_NAMES = ("", "system", "user", "assistant")
#: The role that a turn with a new role, or a new turn, gets after each state.
FOLLOWING = np.array([USER, USER, ASSISTANT, USER])
#: After which states (columns) a turn of each role (rows) can stay.
CAN_STAY = np.array([[0, 0, 0, 0], [1, 0, 0, 0], [1, 1, 0, 1], [0, 0, 1, 0]], dtype=bool)
FINE, BLANK, DUPLICATE, TRUNCATED = range(4)
#: Costs of the edits, and what a truncated turn costs that is not deleted.
RENAME, DELETE, INSERT, CUT_SHORT = 1, 2, 5, 5
#: Initials of the edits in alphabetical order, after the end of the list.
EDITS = "\0DIKR"
_STOP, _DELETE, _INSERT, _KEEP, _RENAME = range(5)
_FAR = 1 << 40

BLOCK_TURNS = 1024
BLOCK_CHARS = 1 << 22
_SPACES = " \t\n\x0b\x0c\r"

#: Findings and edits of a conversation.
REPORT = "blank long, duplicate long, truncated long, illegal long, cost long"


def costs_to_go(codes: np.ndarray, after: np.ndarray, last: bool) -> np.ndarray:
    """Least cost from before each turn, and from the end of ``codes``, for each state; ``after`` is that of what follows.

    A code is 4 times the turn's role plus its fault.  The turns go from the
    last to the first; what can be inserted at the very end counts only if ``last``.
    """
    cost = np.empty((len(codes) + 1, 4), dtype=np.int64)
    cost[-1] = after
    for i in range(len(codes), -1, -1):
        if i < len(codes):
            role, fault = divmod(int(codes[i]), 4)
            then = cost[i + 1]
            best = then + DELETE
            if fault in (FINE, TRUNCATED):
                extra = CUT_SHORT * (fault == TRUNCATED)
                best = np.minimum(best, then[FOLLOWING] + RENAME + extra)
                best = np.where(CAN_STAY[role], np.minimum(best, then[role] + extra), best)
            cost[i] = best
        elif not last:
            continue
        for _ in range(2):  # at most two turns are inserted in one place
            cost[i] = np.minimum(cost[i], cost[i][FOLLOWING] + INSERT)
    return cost


class Arcs(NamedTuple):
    """Edits on a cheapest way: the place they start from (turn * 4 + state), the edit, and the place they lead to."""

    start: np.ndarray
    edit: np.ndarray
    head: np.ndarray


def cheapest_arcs(codes: np.ndarray, cost: np.ndarray, last: bool) -> Arcs:
    n = len(codes)
    role, fault = np.divmod(codes.astype(np.int64), 4)
    here, then, state = cost[:-1], cost[1:], np.arange(4)
    place = np.arange(4 * n + 4).reshape(-1, 4)
    lives = np.isin(fault, (FINE, TRUNCATED))[:, None]
    extra = CUT_SHORT * (fault == TRUNCATED)[:, None]
    found = []

    def add(edit: int, fits: np.ndarray, start: np.ndarray, head: np.ndarray) -> None:
        found.append((start[fits], np.full(int(fits.sum()), edit), np.broadcast_to(head, start.shape)[fits]))

    reachable = here < _FAR
    add(_DELETE, reachable & (here == then + DELETE), place[:-1], place[1:])
    add(_RENAME, reachable & lives & (here == then[:, FOLLOWING] + RENAME + extra), place[:-1], place[1:][:, FOLLOWING])
    stays = reachable & lives & CAN_STAY[role] & (here == then[np.arange(n), role][:, None] + extra)
    add(_KEEP, stays, place[:-1], place[1:][np.arange(n), role][:, None])
    inserts = (cost < _FAR) & (cost == cost[:, FOLLOWING] + INSERT)
    inserts[-1] &= last
    add(_INSERT, inserts, place, place[:, FOLLOWING])
    add(_STOP, (cost[-1] == 0) if last else (cost[-1] < _FAR), 4 * n + state, 4 * n + state)
    return Arcs(*map(np.concatenate, zip(*found)))


def least_edits(arcs: Arcs, place: int) -> tuple[str, int]:
    """The alphabetically least edits from ``place`` on, and the place where they end."""
    rank, size = arcs.edit, 1
    by_start = np.lexsort((rank, arcs.start))
    first = by_start[np.searchsorted(arcs.start[by_start], arcs.head)]  # the least edit from where each one leads
    jumps = [np.where(arcs.edit == _STOP, np.arange(len(first)), first)]
    while (arcs.edit[jumps[-1]] != _STOP).any():
        rank = np.unique(rank * (int(rank.max()) + 1) + rank[jumps[-1]], return_inverse=True)[1]
        jumps.append(jumps[-1][jumps[-1]])
        size *= 2
    from_here = np.flatnonzero(arcs.start == place)
    way = from_here[[rank[from_here].argmin()]]
    for jump in jumps:
        way = np.r_[way, jump[way]]
    edits = arcs.edit[way]
    return "".join(EDITS[e] for e in edits[edits != _STOP]), int(arcs.start[way[-1]])


def audit(blocks: list[bytes]) -> tuple[list[tuple[int, str]], int]:
    """The state before each block of a conversation's codes and the edits in it, and the cost of all.

    Only the costs between blocks are kept on the way back.
    """
    codes = [np.frombuffer(b, dtype=np.uint8) for b in blocks]
    after = [np.array([0, _FAR, _FAR, 0])]
    for i in range(len(codes) - 1, -1, -1):
        after.append(costs_to_go(codes[i], after[-1], i == len(codes) - 1)[0])
    after.reverse()
    state, out = NOTHING, []
    for i, block in enumerate(codes):
        last = i == len(codes) - 1
        ending = after[i + 1]
        edits, end = least_edits(cheapest_arcs(block, costs_to_go(block, ending, last), last), state)
        out.append((state, edits))
        state = end % 4
    return out, int(after[0][NOTHING])


def apply_edits(state: int, edits: str, roles: list[str], texts: list[str]) -> list[tuple[str, str]]:
    """The turns that ``edits`` leave."""
    out, i = [], 0
    for edit in edits:
        if edit == "D":
            i += 1
            continue
        if edit == "K":
            out.append((roles[i], texts[i]))
            state = ROLE_OF_INITIAL[roles[i][0]]
        else:
            state = int(FOLLOWING[state])
            out.append((ROLE_NAMES[state], texts[i] if edit == "R" else ""))
        i += edit != "I"
    return out


def code_of(role: str, text: str) -> int:
    """A turn's role and fault; whether it is a duplicate shows only next to the others."""
    words = text.strip(_SPACES)
    fault = BLANK if not words else FINE if words[-1] in ".!?" else TRUNCATED
    return 4 * ROLE_OF_INITIAL.get(role[:1], 0) + fault


def findings(blocks: list[bytes], cost: int) -> tuple[int, ...]:
    codes = np.frombuffer(b"".join(blocks), dtype=np.uint8)
    role, fault = np.divmod(codes, 4)
    pair = 4 * role[:-1].astype(int) + role[1:]
    legal = np.isin(pair, [4 * SYSTEM + USER, 4 * USER + ASSISTANT, 4 * ASSISTANT + USER])
    return (*(int((fault == f).sum()) for f in (BLANK, DUPLICATE, TRUNCATED)), int((~legal).sum()), cost)


_TURN = pa.struct([("role", pa.string()), ("text", pa.string())])
_BLOCKS = pa.schema([("conversation", pa.int64()), ("part", pa.int64()), ("whole", pa.bool_()), ("codes", pa.binary()),
                     ("roles", pa.list_(pa.string())), ("texts", pa.list_(pa.string()))])


def ordered_blocks(turns: DataFrame) -> DataFrame:
    """Turns (conversation, turn, role, text) in order, as blocks of one conversation each.

    The table is sorted over all partitions, so a conversation of any length is
    spread over as many as it needs.  ``whole`` marks those that surely have
    just one block; duplicates are marked within a block.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        held: dict = {}
        inner = False  # whether the conversation began after another one in this partition

        def block(whole: bool) -> pa.RecordBatch:
            row = {"conversation": held["of"], "part": part, "whole": whole, "codes": bytes(held["codes"]),
                   "roles": held["roles"], "texts": held["texts"]}
            return pa.RecordBatch.from_pylist([row], schema=_BLOCKS)

        for batch in batches:
            for of, role, text in zip(batch.column(0).to_pylist(), strings(batch.column(1)), strings(batch.column(2))):
                if not held or of != held["of"] or len(held["codes"]) >= BLOCK_TURNS or held["chars"] >= BLOCK_CHARS:
                    goes_on = bool(held) and of == held["of"]
                    if held:
                        yield block(inner and not goes_on)
                        part, inner = part + 1, not goes_on
                    held = {"of": of, "codes": bytearray(), "roles": [], "texts": [], "chars": 0, "seen": set()}
                code = code_of(role, text)
                if code % 4 != BLANK:
                    if (role, text) in held["seen"]:
                        code = code // 4 * 4 + DUPLICATE
                    held["seen"].add((role, text))
                held["codes"].append(code)
                held["roles"].append(role)
                held["texts"].append(text)
                held["chars"] += len(text)
        if held:
            yield block(False)

    start = F.substring("text", 1, 64)
    order = ["conversation", "turn", "role", "start", "text_hash", "row"]  # the last spreads rows that are all alike
    return staged(turns.withColumns({"start": start, "text_hash": F.xxhash64("text"), "row": F.monotonically_increasing_id()})
                  .repartitionByRange(*order).sortWithinPartitions(*order).select("conversation", "role", "text")
                  .mapInArrow(cut, "conversation long, part long, whole boolean, codes binary, roles array<string>, texts array<string>"),
                  "conversations")


def with_earlier_duplicates(parts: DataFrame) -> DataFrame:
    """Blocks whose codes also mark the turns that an earlier block of the conversation has."""
    turn = F.posexplode(F.arrays_zip("roles", "texts")).alias("i", "turn")
    said = (parts.select("conversation", "part", "codes", turn)
            .filter(F.conv(F.hex(F.expr("substring(codes, i + 1, 1)")), 16, 10).cast("int") % 4 != BLANK)
            .select("conversation", "part", "i", F.xxhash64("turn").alias("h1"), F.xxhash64(F.lit(1), "turn").alias("h2"))
            .groupBy("conversation", "h1", "h2", "part").agg(F.min("i").alias("i")))
    before = F.min("part").over(Window.partitionBy("conversation", "h1", "h2"))
    again = (said.withColumn("first", before).filter("part > first").groupBy("conversation", "part")
             .agg(F.collect_list("i").alias("again")))

    @F.pandas_udf("binary")
    def mark(codes: pd.Series, again: pd.Series) -> pd.Series:
        out = []
        for code, places in zip(codes, again):
            code = bytearray(code)
            for i in [] if places is None else places:
                code[i] = code[i] // 4 * 4 + DUPLICATE
            out.append(bytes(code))
        return pd.Series(out)

    return parts.join(again, ["conversation", "part"], "left").withColumn("codes", mark("codes", "again")).drop("again")


def repair(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Repaired conversations, as (conversation, part, audit, turns) and the findings, in parts of bounded size.

    Turns are taken by number, those without one first, and equal ones by role
    and text.  A null role or text is one space.  Every part has the findings
    of its whole conversation.  Texts stay where they are; what comes together of
    a very long conversation is one byte for each turn, as in the audit itself.
    """
    space = F.lit(" ")
    rows = turns.select(F.col(key).cast("long").alias("conversation"), F.col(turn).cast("long").alias("turn"),
                        F.coalesce(F.col(role).cast("string"), space).alias("role"), F.coalesce(text, space).alias("text"))
    blocks = ordered_blocks(rows)
    out = f"conversation long, part long, audit string, turns array<struct<role: string, text: string>>, {REPORT}"
    arrow = pa.schema([("conversation", pa.int64()), ("part", pa.int64()), ("audit", pa.string()), ("turns", pa.list_(_TURN)),
                       *((c.split()[0], pa.int64()) for c in REPORT.split(", "))])

    def finished(rows: list[dict], edits: list[tuple[int, str]], reports: list) -> pa.RecordBatch:
        made = []
        for row, (state, audited), report in zip(rows, edits, reports):
            left = apply_edits(state, audited, row["roles"], row["texts"])
            made.append([row["conversation"], row["part"], audited, [{"role": r, "text": t} for r, t in left], *report])
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*made), arrow)], schema=arrow)

    def repair_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remembered = lru_cache(1 << 16)(lambda codes: (audit([codes]), findings([codes], 0)[:-1]))  # short ones recur
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = batch.slice(at, 256).to_pylist()
                audits = [remembered(r["codes"]) for r in rows]
                yield finished(rows, [edits[0] for (edits, _), _ in audits], [(*found, cost) for (_, cost), found in audits])

    def repair_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield finished([row], [(row["state"], row["audit"])], [[row[name] for name in arrow.names[4:]]])

    def audit_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for of, parts in zip(batch["conversation"], batch["parts"]):
                codes = [p["codes"] for p in parts]
                edits, cost = audit(codes)
                report = dict(zip((c.split()[0] for c in REPORT.split(", ")), findings(codes, cost)))
                yield pd.DataFrame({"conversation": of, "part": [p["part"] for p in parts], "state": [s for s, _ in edits],
                                    "audit": [e for _, e in edits]}).assign(**report)

    parts = staged(with_earlier_duplicates(blocks.filter("not whole")), "conversations")
    audits = (parts.groupBy("conversation").agg(F.sort_array(F.collect_list(F.struct("part", "codes"))).alias("parts"))
              .mapInPandas(audit_all, f"conversation long, part long, state int, audit string, {REPORT}"))
    rest = parts.select("conversation", "part", "roles", "texts").join(staged(audits, "conversations"), ["conversation", "part"])
    return blocks.filter("whole").mapInArrow(repair_whole, out).union(rest.mapInArrow(repair_parts, out))


def turn_gaps(turns: DataFrame, key: str = "conv_id", turn: str = "turn") -> DataFrame:
    """(conversation, gaps): how many numbers between a conversation's first and last turn no turn has."""
    numbers = turns.select(F.col(key).cast("long").alias("conversation"), F.col(turn).cast("long").alias("turn")).distinct()
    return numbers.groupBy("conversation").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"))


def repair_report(turns: DataFrame, conversations: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row per conversation: what was wrong, the edits and their cost, and a checksum of the repaired turns.

    ``conversations`` lists the keys to report; one without turns has no
    findings.  The checksum is over ``role:text`` lines.
    """
    line = F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    names = [c.split()[0] for c in REPORT.split(", ")]
    pieces = staged(repair(turns, key).select("conversation", "part", "audit", *names, F.size("turns").alias("n"),
                                              F.array_join(line, "\n").alias("lines")), "conversations")

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, digest, started = None, None, False
        for batch in batches:
            for conversation, n, lines in zip(*(c.to_pylist() for c in batch.columns)):
                if digest is None or conversation != of:
                    if digest is not None:
                        yield pa.RecordBatch.from_arrays([pa.array([of], pa.int64()), pa.array([digest.hexdigest()])], names=["conversation", "sha256"])
                    of, digest, started = conversation, hashlib.sha256(), False
                if n:
                    digest.update(("\n" * started + lines).encode("utf-8", "surrogatepass"))
                    started = True
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([of], pa.int64()), pa.array([digest.hexdigest()])], names=["conversation", "sha256"])

    sums = (pieces.select("conversation", "part", "n", "lines").repartition("conversation").sortWithinPartitions("conversation", "part")
            .select("conversation", "n", "lines").mapInArrow(checksums, "conversation long, sha256 string"))
    audits = (pieces.groupBy("conversation")
              .agg(*[F.max(c).alias(c) for c in names],
                   F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("part", "audit"))), lambda p: p["audit"]), "").alias("audit")))
    listed = conversations.select(F.col(key).cast("long").alias("conversation")).distinct()
    done = (listed.join(turn_gaps(turns, key), "conversation", "left").join(audits, "conversation", "left")
            .join(sums, "conversation", "left"))
    return done.select(F.col("conversation").alias(key), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", *names)],
                       F.coalesce("audit", F.lit("")).alias("audit"),
                       F.coalesce("sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))
