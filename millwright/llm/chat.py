"""Chat formatting: who speaks in a transcript, and a canonical rendering of its turns.

A transcript is rows of text; a row may hold one turn or many.  Its lines are read for
speaker markers such as ``Human:``, and a hidden Markov model with the speakers as states decides
who says what.  It sees a line's marker, and of the lines up to the next one how long they are, whether they ask a
question and whether they belong to a list or to code.  The Viterbi algorithm finds the
likeliest speakers of a whole conversation, so a name before a colon that doesn't fit stays text.

Conversations are sorted and cut into ranges, one for each task, so a very long one is decoded in several
tasks.  A first pass finds the best scores for every pair of speakers before and at the end
of a range, the speakers at the borders follow from these few scores, and a last pass fills in the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.segments import SEGMENT, segment_rows

ROLES = ("system", "user", "assistant")
# Names that transcripts use for each role, in a role column or before a colon at the start of a line.
MARKERS = {
    "system": ("system", "developer", "instructions", "context"),
    "user": ("user", "human", "customer", "question", "prompter", "q"),
    "assistant": ("assistant", "ai", "bot", "gpt", "model", "agent", "answer", "a"),
}
# States of the model: the three roles, and any other that a role column names.
OTHER, STATES = 3, 4
START = STATES
# What is known of a speaker: a marker in the text (0 to 2), nothing, or a given role (GIVEN + state).
UNMARKED, GIVEN = 3, 4
# Lengths are seen on a scale of powers of two.
LENGTHS = 16
# How often a marker in a text names the true speaker.
TRUST = 0.99

_ALL = "|".join(name for names in MARKERS.values() for name in names)
_MARKER = rf"[ \t]*(?:<\|im_start\|>({_ALL})[ \t]*(?=\n|$)|(?:###[ \t]*|<\|)?({_ALL})(?:[ \t]*\|>|[ \t]*:|>))"
_AT_START = rf"(?i)\A{_MARKER}"


def _state(name: Column) -> Column:
    """0, 1 or 2 for a role's name, 3 for anything else."""
    chosen = F.lit(OTHER)
    for i, role in enumerate(ROLES):
        chosen = F.when(F.lower(F.btrim(name)).isin(*MARKERS[role]), i).otherwise(chosen)
    return chosen


def _length(text: Column) -> Column:
    return F.least(F.floor(F.log2(F.length(text) + 1)), F.lit(LENGTHS - 1)).cast("int")


def _marker(part: Column) -> Column:
    return _state(F.concat(F.regexp_extract(part, _AT_START, 1), F.regexp_extract(part, _AT_START, 2)))


def _parts(text: Column) -> Column:
    """A text cut before each line that begins with a marker."""
    return F.split(F.regexp_replace(text, r"\A\s*\n", ""), rf"(?imd)^(?={_MARKER})")


def _look(line: Column) -> Column:
    """What is seen of a line: its length, a question mark, and the signs of a list, a heading or code."""
    return _length(line) + LENGTHS * line.contains("?").cast("int") + 2 * LENGTHS * line.rlike(r"^\s*([-*#>`|]|\d+[.)])").cast("int")


def _pieces(parts: Column, given: Column) -> Column:
    """``known``, ``size`` and the ``lines``' looks for each part of a text."""

    def piece(part: Column) -> Column:
        lines = F.filter(F.split(part, "\n"), lambda line: F.btrim(line) != "")
        return F.struct(F.coalesce(given + GIVEN, _marker(part)).alias("known"), _length(part).alias("size"), F.transform(lines, _look).alias("lines"))

    return F.transform(parts, piece)


class Pieces:
    """The pieces of a batch of rows: what is known of their speakers, and where conversations begin."""

    def __init__(self, batch: pa.RecordBatch, previous: int | None):
        column = batch.column("pieces")
        self.counts = column.value_lengths().to_numpy()
        self.known, self.size, self.lines = column.flatten().flatten()
        self.known = self.known.to_numpy()
        self.chain = np.repeat(batch.column("chain").to_numpy(), self.counts)
        self.new = np.append(self.chain[0] != previous, self.chain[1:] != self.chain[:-1])

    def scores(self, named: np.ndarray, sizes: np.ndarray, looks: np.ndarray) -> np.ndarray:
        """For each piece the log probability of what is seen of it, under each speaker.

        The lines of a piece are much alike, so they count together as one observation.
        """
        n = self.lines.value_lengths().to_numpy()
        owner, seen = np.repeat(np.arange(len(n)), n), self.lines.flatten().to_numpy()
        lines = np.stack([np.bincount(owner, looks[s, seen], len(n)) for s in range(STATES)], 1) / np.maximum(n, 1)[:, None]
        return named[:, self.known].T + sizes[:, self.size.to_numpy()].T + lines


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often known speakers follow each other in a range; its first and last piece, for the pairs across borders."""
    counts, first, chain, last = np.zeros((STATES + 1, STATES), np.int64), None, None, -1
    for batch in batches:
        if not batch.num_rows:
            continue
        pieces = Pieces(batch, chain)
        state = np.where(pieces.known == UNMARKED, -1, pieces.known % GIVEN)
        before = np.where(pieces.new, START, np.append(last, state[:-1]))
        if first is None:
            first, before[0] = (batch.column(SEGMENT)[0].as_py(), int(pieces.chain[0]), int(state[0])), -1
        both = (before >= 0) & (state >= 0)
        np.add.at(counts, (before[both], state[both]), 1)
        chain, last = int(pieces.chain[-1]), int(state[-1])
    if first is not None:
        row = [*first, chain, last, counts.ravel().tolist()]
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in row], ["segment", "first_chain", "first", "last_chain", "last", "pairs"])


def _model(rows: DataFrame) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Log probabilities of a speaker after another (last row: at the start), and of all that is seen of a piece."""
    after = np.full((STATES + 1, STATES), 0.5)
    # Without any marked turn, speakers take turns.
    after[[1, 2], [2, 1]] += 1
    chain, last = None, -1
    ranges = rows.select(SEGMENT, "chain", "pieces").mapInArrow(
        _count_pairs, "segment bigint, first_chain bigint, first bigint, last_chain bigint, last bigint, pairs array<bigint>"
    )
    for r in sorted(ranges.collect()):  # One row for each task.
        after += np.reshape(r["pairs"], after.shape)
        before = last if r["first_chain"] == chain else START
        if before >= 0 and r["first"] >= 0:
            after[before, r["first"]] += 1
        chain, last = r["last_chain"], r["last"]

    sizes, looks = np.full((STATES, LENGTHS), 0.5), np.full((STATES, 4 * LENGTHS), 0.5)
    known = rows.select(F.inline("pieces")).where(F.col("known") != UNMARKED).withColumn("state", F.col("known") % GIVEN)
    for r in known.groupBy("state", "size").count().collect():
        sizes[r["state"], r["size"]] += r["count"]
    for r in known.select("state", F.explode("lines").alias("look")).groupBy("state", "look").count().collect():
        looks[r["state"], r["look"]] += r["count"]

    named = np.zeros((STATES, GIVEN + STATES))
    named[:OTHER, :OTHER] = (1 - TRUST) / 2
    named[range(OTHER), range(OTHER)], named[:OTHER, UNMARKED] = TRUST, 1.0
    named[range(STATES), range(GIVEN, GIVEN + STATES)] = 1.0
    with np.errstate(divide="ignore"):
        named = np.log(named)
    shares = lambda counts: np.log(counts / counts.sum(1, keepdims=True))
    return shares(after), (named, shares(sizes), shares(looks))


def border_speakers(ranges: list[tuple[int, list[tuple[int, np.ndarray]]]]) -> dict[int, tuple[int, int]]:
    """The speakers before and at the end of each range.

    A range has its number and its first and last conversation (one entry if they are the same), each with the best
    scores for every speaker before it (or the start) and at its end.
    """
    found: dict[int, list[int]] = {}
    open_chain, path, score = None, [], None

    def close() -> None:
        last = int(score.argmax()) if path else 0
        for segment, back in reversed(path):
            before = int(back[last])
            found.setdefault(segment, []).append((before, last))
            last = before

    for segment, runs in ranges:
        for chain, scores in runs:
            if chain != open_chain or not path:
                close()
                open_chain, path, score = chain, [], np.append(np.full(STATES, -np.inf), 0.0)
            ways = score[:, None] + scores
            path.append((segment, ways.argmax(0)))
            score = np.append(ways.max(0), -np.inf)
    close()
    return {segment: (runs[0][0], runs[-1][1]) for segment, runs in found.items()}


def format_turns(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", text: str = "text", role: str | None = "role"
) -> DataFrame:
    """Recover the speakers of a transcript and render every turn in one format.

    Returns for every turn found its ``conversation`` key, the ``turn`` of the row that holds it, ``part`` (its place in
    that row, from 0), ``role``, ``text`` without the speaker marker, and ``rendered``, such as
    ``<|user|>\\nHello\\n``.

    A row with a ``role`` is one turn of that speaker, and its text stays whole; names outside ``MARKERS`` stay as they
    are.  Only if its text begins with the role's own marker and has three marked lines or more, of several speakers, is
    it read as a transcript.  A row without a role may hold any number of turns.  Each begins at a line with a marker
    (``Human: ...``, ``### Assistant: ...``, ``<|user|>``, ``<|im_start|>user``); blanks at the ends of turns and blank lines at the
    start of the row go.
    The model learns from all marked turns how speakers follow each other and how their turns look.

    Rows are ordered by ``turn``, nulls first, and within it by a hash of their text; repeated rows are turns of their own.
    Rows with a null conversation key form one conversation.  A null or empty text is an empty turn.
    """
    name = F.nullif(F.btrim(F.col(f"`{role}`").cast("string")), F.lit("")) if role else F.lit(None).cast("string")
    rows = turns.select(
        F.xxhash64(F.col(f"`{conversation}`")).alias("chain"), F.col(f"`{conversation}`").alias("conversation"), F.col(f"`{turn}`").alias("turn"),
        F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"), name.alias("name"),
    ).withColumn("tie", F.xxhash64("text", "name"))
    given, marks = F.when(F.col("name").isNotNull(), _state(F.col("name"))), F.transform(_parts(F.col("text")), _marker)
    transcript = (given < OTHER) & (F.size(marks) > 2) & (marks[0] == given) & F.exists(marks, lambda m: m != given)
    rows = rows.withColumn("split", F.col("name").isNull() | transcript)
    pieces = F.when(F.col("split"), _pieces(_parts(F.col("text")), F.lit(None).cast("int"))).otherwise(_pieces(F.array("text"), given))
    rows = segment_rows(rows.withColumn("pieces", pieces), "chain", ["turn", "tie"])
    after, seen = _model(rows)
    between = after[:STATES]

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best scores of a range's first and last conversation."""
        segment, chain, score, head = None, None, None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            pieces, segment = Pieces(batch, chain), batch.column(SEGMENT)[0].as_py()
            shown, starts = pieces.scores(*seen), np.flatnonzero(pieces.new)
            # Conversations that begin and end inside the batch have no part in this, unless one is the first.
            runs = np.split(np.arange(len(shown)), starts)
            for i, run in enumerate(runs):
                if not len(run) or (head is not None and 0 < i < len(runs) - 1):
                    continue
                for at in run:
                    if pieces.new[at]:
                        if head is None and score is not None:
                            head = (chain, score)
                        chain, score = int(pieces.chain[at]), after + shown[at]
                    else:
                        score = (score[:, :, None] + between).max(1) + shown[at]
        if segment is not None:
            runs = [(chain, score)] if head is None else [head, (chain, score)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([segment] * len(runs)), pa.array([c for c, _ in runs]), pa.array([s.ravel().tolist() for _, s in runs])],
                ["segment", "chain", "scores"],
            )

    ranges: dict[int, list[tuple[int, np.ndarray]]] = {}
    for r in rows.select(SEGMENT, "chain", "pieces").mapInArrow(ends, "segment bigint, chain bigint, scores array<double>").collect():
        ranges.setdefault(r["segment"], []).append((r["chain"], np.reshape(r["scores"], after.shape)))
    borders = border_speakers(sorted(ranges.items(), key=lambda r: r[0]))

    def speakers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add each row's turns.  A batch waits until its speakers no longer depend on what follows."""
        held, chain, score, last = [], None, None, 0

        def settled(state: int, keep: int) -> Iterator[pa.RecordBatch]:
            done = []
            while len(held) > keep:
                batch, pieces, back = held.pop(len(held) - 1 - keep)
                path = np.empty(len(back), int)
                for i in range(len(back) - 1, -1, -1):
                    path[i], state = state, back[i][state]
                done.append(_with_turns(batch, pieces, path))
            yield from reversed(done)

        for batch in batches:
            if not batch.num_rows:
                continue
            pieces, back = Pieces(batch, chain), []
            for new, shown in zip(pieces.new, pieces.scores(*seen)):
                if score is None:
                    before, last = borders[batch.column(SEGMENT)[0].as_py()]
                    back.append([0] * STATES)
                    score = after[before] + shown
                elif new:
                    back.append([int(score.argmax())] * STATES)
                    score = after[START] + shown
                else:
                    ways = score[:, None] + between
                    back.append(ways.argmax(0).tolist())
                    score = ways.max(0) + shown
            held.append((batch, pieces, back))
            chain = int(pieces.chain[-1])
            ways = set(np.flatnonzero(score > -np.inf).tolist())
            for step in reversed(back):
                ways = {step[state] for state in ways}
            if len(ways) == 1:
                yield from settled(ways.pop(), 1)
        yield from settled(last, 0)

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    passed = ", ".join(f"{c} {kinds[c]}" for c in ("conversation", "turn", "text", "name", "split"))
    spoken = rows.select("conversation", "turn", "text", "name", "split", SEGMENT, "chain", "pieces").mapInArrow(
        speakers, f"{passed}, turns array<struct<first:int,n:int,state:int,marked:boolean>>"
    )
    parts = F.when(F.col("split"), _parts(F.col("text"))).otherwise(F.array("text"))
    said = F.array_join(F.slice("parts", F.col("first") + 1, F.col("n")), "")
    said = F.when(F.col("marked"), F.regexp_replace(said, rf"{_AT_START}\s*", "")).otherwise(said)
    blanks = F.lit(" \t\r\n")
    said = F.when(F.col("split"), F.rtrim(F.regexp_replace(F.rtrim(said, blanks), r"<\|im_end\|>\z", ""), blanks)).otherwise(said)
    speaker = F.when(F.col("state") == OTHER, F.col("name")).otherwise(F.element_at(F.array(*map(F.lit, (*ROLES, ""))), F.col("state") + 1))
    found = spoken.withColumn("parts", parts).select("*", F.posexplode("turns").alias("part", "found")).select("*", "found.*")
    found = found.select("conversation", "turn", "part", speaker.alias("role"), said.alias("text"))
    rendered = F.concat(F.lit("<|"), "role", F.lit("|>\n"), F.btrim("text"), F.lit("\n"))
    return found.select(F.col("conversation").alias(conversation), F.col("turn").alias(turn), "part", "role", "text", rendered.alias("rendered"))


def _with_turns(batch: pa.RecordBatch, pieces: Pieces, path: np.ndarray) -> pa.RecordBatch:
    """A batch with the turns of each row.

    A turn begins with a row, at a marker that names its speaker, or where the speaker changes.  Other
    marked lines are text of the turn before them.
    """
    rows = np.append(0, np.cumsum(pieces.counts))
    marked = path == pieces.known
    begins = marked | np.append(True, path[1:] != path[:-1])
    begins[rows[:-1]] = True
    first = np.flatnonzero(begins)
    place = first - np.repeat(rows[:-1], pieces.counts)[first]
    turns = pa.StructArray.from_arrays(
        [pa.array(x.astype(np.int32)) for x in (place, np.diff(np.append(first, len(path))), path[first])] + [pa.array(marked[first])],
        ["first", "n", "state", "marked"],
    )
    listed = pa.ListArray.from_arrays(pa.array(np.searchsorted(first, rows).astype(np.int32)), turns)
    names = ["conversation", "turn", "text", "name", "split"]
    return pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), listed], [*names, "turns"])
