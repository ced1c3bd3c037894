"""Repair conversations so that users and assistants take turns again.

A turn can be blank, repeat an earlier one, or break off before its end.  Repairs keep,
re-role, delete or insert turns at the lowest total cost (see ``turn_grammar``).

1. Each turn is reduced to its role's initial, its faults and a digest of its text;
   the first of equal turns is found by a group-by.
2. These small rows are sorted over the whole cluster, so a very long conversation is
   dealt over many tasks.  Each task turns its runs of turns into matrices, whose
   grammar all conversations of a batch share.
3. A conversation's matrices and then its turns stream through one task in order; it
   holds the edits and one batch of turns, never a whole conversation's texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolake.llm import turn_grammar
from cargolake.llm.tables import text_slices

BLANKS = " \t\n\x0b\x0c\r"
LOWEST_ID = -(1 << 63)
CELLS = turn_grammar.STATES**2
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

ROLES = {"s": 0, "u": 1, "a": 2}  # by initial; all others are 3
USUAL = np.zeros((4, 4), bool)  # roles that may follow each other
USUAL[[0, 1, 2], [1, 2, 1]] = True

_RUN = dict.fromkeys(["blank", "duplicate", "truncated", "illegal", "first_role", "last_role", "turns", "first_turn", "last_turn"], "long")
_RUN |= {"costs": "array<long>", "edits": "array<string>"}
_ARROW = {"long": pa.int64(), "string": pa.string(), "array<long>": pa.list_(pa.int64()), "array<string>": pa.list_(pa.string())}
_REPORT = {"conv_id": "long", **dict.fromkeys(COUNTS, "long"), "audit": "string", "repaired_sha256": "string"}
_TURN = {"conv_id": "long", "place": "long", "role": "string", "text": "string"}


def _ddl(fields: dict[str, str]) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in fields.items())


def _batch(rows: list, fields: dict[str, str]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, _ARROW[kind]) for c, kind in zip(columns, fields.values(), strict=True)], [*fields])


def _marked(turns: DataFrame) -> DataFrame:
    """The turns with what orders them: ``turn``, ``role`` and a digest of the text."""
    role, text = (F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))
    rows = turns.select(F.coalesce("conv_id", F.lit(LOWEST_ID)).alias("conv_id"), "turn", role, text)
    return rows.withColumn("mark", F.unhex(F.md5("text")))


def _faults(marked: DataFrame) -> DataFrame:
    """One small row for each different turn: how often it stands there and its fault."""
    shown = F.rtrim("text", F.lit(BLANKS))
    fault = F.when(shown == "", "blank").when(~F.right(shown, F.lit(1)).isin(*".!?"), "truncated")
    counted = marked.withColumn("fault", fault).groupBy("conv_id", "turn", "role", "mark", "fault").agg(F.count(F.lit(1)).alias("times"))
    said = ["conv_id", "role", "mark"]
    first = counted.groupBy(*said).agg(F.min(F.struct("turn")).alias("first"))
    return counted.join(first, said).select(
        "conv_id", "turn", F.substring("role", 1, 1).alias("initial"), "role", "mark", "fault", "times",
        F.col("first.turn").eqNullSafe(F.col("turn")).alias("new"),
    )


def _matrices(runs: list[np.ndarray]) -> list[tuple[list, list]]:
    """Costs and edits of each run of turns; equal runs are settled once."""
    different = {run.tobytes(): run for run in runs}
    cells = {}
    for key, matrix in zip(different, turn_grammar.matrices([*different.values()]), strict=True):
        held = [cell for row in matrix for cell in row]
        cells[key] = [c and c[0] for c in held], [c and "".join(turn_grammar.pieces(c[1])) for c in held]
    return [cells[run.tobytes()] for run in runs]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch's stretch of each conversation as one row: its counts and its matrix."""
    place = TaskContext.get().partitionId() << 32
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = batch.to_pandas()
        ids, times, fault = rows.conv_id.to_numpy(), rows.times.to_numpy(), rows.fault.to_numpy()
        blank = fault == "blank"
        new = rows.new.to_numpy(bool) & ~blank
        cut = new & (fault == "truncated")
        roles = rows.initial.map(ROLES).fillna(3).to_numpy(np.int64)
        # Of equal turns at one place the first may stay, the others are duplicates.
        starts = np.concatenate([[0], np.cumsum(times)])
        symbols = np.full(starts[-1], turn_grammar.DELETED)
        symbols[starts[:-1]] = np.where(new, roles + 4 * cut, turn_grammar.DELETED)
        borders = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1], [True]])).tolist()
        stretches = [*zip(borders, borders[1:], strict=False)]
        cells = _matrices([symbols[starts[a] : starts[b]] for a, b in stretches])
        out = []
        for (a, b), matrix in zip(stretches, cells, strict=True):
            turns = batch.column("turn").slice(a, b - a).unique().drop_null().to_pylist()
            counts = (
                times[a:b][blank[a:b]].sum(),
                times[a:b][~blank[a:b]].sum() - new[a:b].sum(),
                cut[a:b].sum(),
                (times[a:b] - 1).sum() + (~USUAL[roles[a : b - 1], roles[a + 1 : b]]).sum(),
            )
            span = (turns[0], turns[-1]) if turns else (None, None)
            out.append((ids[a], place, *counts, roles[a], roles[b - 1], len(turns), *span, *matrix))
            place += 1
        yield _batch(out, {"conv_id": "long", "place": "long", **_RUN})


@dataclass
class _Conversation:
    """What is known of the conversation that streams by."""

    conv_id: int
    run: turn_grammar.Matrix = field(default_factory=lambda: turn_grammar.BEGINNING)
    counts: dict[str, int] = field(default_factory=lambda: dict.fromkeys(COUNTS, 0))
    last: dict | None = None
    turns: int = 0
    first_turn: int | None = None
    last_turn: int | None = None
    edits: str | None = None
    done: int = 0
    place: int = 0
    due: str = "user"

    def add(self, run: dict) -> None:
        cells = [None if c is None else (c, e) for c, e in zip(run["costs"], run["edits"], strict=True)]
        size = turn_grammar.STATES
        self.run = turn_grammar.product(self.run, [cells[i : i + size] for i in range(0, CELLS, size)])
        for name in ("blank", "duplicate", "truncated", "illegal"):
            self.counts[name] += run[name]
        if self.last:
            self.counts["illegal"] += int(not USUAL[self.last["last_role"], run["first_role"]])
        self.last = run
        if run["turns"]:
            self.turns += run["turns"] - (run["first_turn"] == self.last_turn)
            self.first_turn = run["first_turn"] if self.first_turn is None else self.first_turn
            self.last_turn = run["last_turn"]

    def report(self) -> dict:
        """Settle the edits, once all runs are known."""
        cost, edits = turn_grammar.cheapest(self.run)
        self.edits = "".join(turn_grammar.pieces(edits))
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return self.counts | {"gaps": gaps, "cost": cost, "audit": self.edits}

    def _turn(self, role: str, text: str) -> tuple:
        self.due = "assistant" if role.startswith("u") else "user"
        self.place += 1
        return self.conv_id, self.place - 1, role, text, None

    def inserted(self) -> Iterator[tuple]:
        while self.edits[self.done : self.done + 1] == "I":
            self.done += 1
            yield self._turn(self.due, "")

    def repaired(self, role: str, text: str) -> Iterator[tuple]:
        yield from self.inserted()
        edit = self.edits[self.done]
        self.done += 1
        if edit != "D":
            yield self._turn(role if edit == "K" else self.due, text)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Rows (conversation, place, role, text, report), a batch at a time: each conversation's report, then its turns."""
    current = None
    for batch in batches:
        out = []
        for rows in text_slices(iter([batch])):
            for conv_id, role, text, run in zip(*(rows.column(c).to_pylist() for c in ("conv_id", "role", "text", "run")), strict=True):
                if current is None or current.conv_id != conv_id:
                    if current:
                        out += _finished(current)
                    current = _Conversation(conv_id)
                if run:
                    current.add(run)
                elif text is not None:
                    if current.edits is None:
                        out.append((conv_id, None, None, None, current.report()))
                    out += current.repaired(role, text)
        yield out
    if current:
        yield _finished(current)


def _finished(conversation: _Conversation) -> list[tuple]:
    if conversation.edits is None:  # no turns at all
        return [(conversation.conv_id, None, None, None, conversation.report())]
    return [*conversation.inserted()]


def _streamed(turns: DataFrame, known: DataFrame | None) -> DataFrame:
    """Every conversation's runs and then its turns, in order, inside one partition."""
    marked = _marked(turns)
    order = ["conv_id", "turn", "role", "mark"]
    runs = (
        _faults(marked).repartitionByRange(*order).sortWithinPartitions(*order)
        .select("conv_id", "turn", "initial", "fault", "times", "new")
        .mapInArrow(_runs, f"conv_id long, place long, {_ddl(_RUN)}")
    )
    rows = marked.withColumn("place", F.lit((1 << 63) - 1)).unionByName(
        runs.select("conv_id", "place", F.struct(*_RUN).alias("run")), allowMissingColumns=True
    )
    if known is not None:
        ids = known.select(F.coalesce("conv_id", F.lit(LOWEST_ID)).alias("conv_id")).distinct()
        rows = rows.unionByName(ids.withColumn("place", F.lit(-1).cast("long")), allowMissingColumns=True)
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "place", "turn", "role", "mark").select("conv_id", "role", "text", "run")


def _own_id(conv_id: int) -> int | None:
    return None if conv_id == LOWEST_ID else conv_id


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of all repaired conversations: ``conv_id``, ``place`` (from 0), ``role`` and ``text``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; extra columns are
    ignored.  Turns are taken by ``turn``, a missing one first, equal ones by role and
    then in a fixed order.  A null role or text counts as empty, and rows without
    a ``conv_id`` are one conversation.  Conversations that lose all turns have no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _repaired(batches):
            yield _batch([(_own_id(row[0]), *row[1:4]) for row in rows if row[4] is None], _TURN)

    return _streamed(turns, None).mapInArrow(run, _ddl(_TURN))


def repair_reports(turns: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """One row for each conversation: its faults, the cheapest edits and a digest of the result.

    ``gaps`` counts the numbers missing between the first and last ``turn``; ``blank``,
    ``duplicate`` and ``truncated`` count turns by their first fault; ``illegal`` counts
    neighbours whose roles may not follow each other.  ``cost`` and ``audit`` are the
    cheapest edits, and ``repaired_sha256`` is over the repaired ``role:text``, joined by
    line feeds.  Conversations that only ``known`` names have zeros and no edits.
    Odd rows count as in ``repaired_turns``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        report = digest = None
        for rows in _repaired(batches):
            out = []
            for conv_id, place, role, text, found in rows:
                if found is None:
                    digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
                    continue
                if report:
                    out.append([*report, digest.hexdigest()])
                report, digest = [_own_id(conv_id), *(found[c] for c in [*COUNTS, "audit"])], hashlib.sha256()
            yield _batch(out, _REPORT)
        if report:
            yield _batch([[*report, digest.hexdigest()]], _REPORT)

    return _streamed(turns, known).mapInArrow(run, _ddl(_REPORT))
