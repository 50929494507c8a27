"""Repair of conversations: the cheapest edits that leave an optional system turn and pairs of user and assistant turns.

Each row is kept (K), given the role user or assistant (R) or deleted (D), and
empty turns may be inserted (I). The edits' letters in order are the audit; of
the cheapest audits the ASCII-least is taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtrack.sources.store import materialize

WHITE = " \t\n\x0b\f\r"
INITIALS = "sua"  # anything else is an unknown role
FAULTS = ("", "blank", "duplicate", "truncated")
EDITS = "DIKR"
DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5

#: What has been written so far: nothing, a system turn, a user turn or an assistant turn; and what an initial makes of it.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
WANTED = "uuau"  # the initial of an inserted or reroled turn
NEVER = 1 << 40

#: Rows whose paths are ranked together; longer conversations are walked in sections of this size.
SECTION = 1 << 16


class Costs:
    """The cost table of the edits, computed from a conversation's end to its start.

    What a row adds depends only on its code and on how the costs after it
    differ, so each such case is worked out once and then looked up.
    """

    def __init__(self):
        self.known: dict[tuple, tuple[int, tuple, int]] = {}
        # Per case, state and edit: 4 x (rows taken) + next state, or -1 where the edit is not among the cheapest.
        self.arcs = [np.full((4, len(EDITS)), -1)]
        self.end = self.case((0, NEVER, NEVER, 0), None)

    def case(self, after: tuple[int, ...], code: int | None) -> tuple[int, tuple, int]:
        """The number of a case, the costs before the row less their minimum, and that minimum."""
        if (after, code) in self.known:
            return self.known[after, code]
        options: list[dict[str, tuple[int, int]]] = [{} for _ in range(4)]
        if code is None:
            before = list(after)
        else:
            fault, initial = divmod(code, 4)
            kept = TRUNCATED if FAULTS[fault] == "truncated" else 0
            for state, ways in enumerate(options):
                ways["D"] = DELETE + after[state], 4 + state
                if FAULTS[fault] not in ("blank", "duplicate"):
                    to = FOLLOWS[state].get(INITIALS[initial] if initial < 3 else "")
                    if to is not None:
                        ways["K"] = kept + after[to], 4 + to
                    to = FOLLOWS[state][WANTED[state]]
                    ways["R"] = REROLE + kept + after[to], 4 + to
            before = [min(cost for cost, _ in ways.values()) for ways in options]
        for _ in range(2):  # more than two turns are never inserted in a row
            before = [min(cost, INSERT + before[FOLLOWS[state][WANTED[state]]]) for state, cost in enumerate(before)]
        arcs = np.full((4, len(EDITS)), -1)
        for state, ways in enumerate(options):
            to = FOLLOWS[state][WANTED[state]]
            for edit, (cost, target) in (ways | {"I": (INSERT + before[to], to)}).items():
                if cost == before[state]:
                    arcs[state, EDITS.index(edit)] = target
        least = min(before)
        self.arcs.append(arcs)
        self.known[after, code] = found = len(self.arcs) - 1, tuple(x - least for x in before), least
        return found

    def of(self, codes: bytes) -> tuple[int, np.ndarray]:
        """The least cost of a conversation, and the case of each row and of the end."""
        number, costs, total = self.end
        cases = np.empty(len(codes) + 1, np.int64)
        cases[-1] = number
        for i in range(len(codes) - 1, -1, -1):
            cases[i], costs, least = self.case(costs, codes[i] - 65)
            total += least
        return total + costs[START], cases


def least_audits(arcs: np.ndarray, pieces: list[np.ndarray], states: list[int]) -> tuple[list[str], list[int]]:
    """The ASCII-least cheapest audit of each piece from its state on, and the state it ends in.

    The nodes ranked are the cheapest edits of every row and state. They are
    ranked by their first letter, then by the audits of 2, 4, 8, ... letters that
    start with them: such an audit is one of half the length followed by
    another, which a pointer of half the length leads to. The edits out of one
    state have different letters, so a pointer's way is never in doubt. The ranks
    choose each state's edit, and pointers doubled once more list the audit.
    """
    entries = np.concatenate([np.append(piece, 0) for piece in pieces])  # case 0 has no edits: it ends a piece
    first = np.cumsum([0] + [len(piece) + 1 for piece in pieces[:-1]]) * 4 + np.array(states)
    to = arcs[entries].reshape(-1, len(EDITS))
    node, letter = np.nonzero(to >= 0)
    target = node // 4 * 4 + to[node, letter]
    end, begins = len(node), np.searchsorted(node, np.arange(len(to) + 1))
    some = begins[1:] > begins[:-1]

    def best(rank: np.ndarray) -> np.ndarray:
        """The edit of the lowest rank out of each node; ``end`` if there is none."""
        ordered = np.lexsort((rank[:-1], node))
        return np.where(some, np.append(ordered, end)[begins[:-1]], end)

    rank = np.append(letter + 1, 0)
    pointer = np.append(best(rank)[target], end)
    while (pointer != end).any():
        rank = np.unique(rank * (end + 2) + rank[pointer], return_inverse=True)[1]
        pointer = pointer[pointer]
    chosen = best(rank)
    pointer = np.append(chosen[target], end)
    edits, piece, place, length = chosen[first], np.arange(len(pieces)), np.zeros(len(pieces), np.int64), 1
    edits, piece, place = (x[edits != end] for x in (edits, piece, place))
    while (more := pointer[edits] != end).any():
        edits, piece, place = np.append(edits, pointer[edits][more]), np.append(piece, piece[more]), np.append(place, place[more] + length)
        pointer, length = pointer[pointer], 2 * length
    ordered = np.lexsort((place, piece))
    edits, after = edits[ordered], np.cumsum(np.bincount(piece, minlength=len(pieces)))
    text = np.frombuffer(EDITS.encode(), np.uint8)[letter[edits]].tobytes().decode()
    audits = [text[a:b] for a, b in zip([0, *after[:-1]], after)]
    return audits, [int(target[edits[b - 1]] % 4) if audit else state for audit, b, state in zip(audits, after, states)]


def cheapest_repairs(conversations: list[bytes]) -> list[tuple[int, str]]:
    """The cost and audit of each conversation, given as one code per row: 65 + 4 x fault + initial."""
    costs = Costs()
    found = [costs.of(codes) for codes in conversations]
    arcs, audits = np.array(costs.arcs), [""] * len(found)
    short = [i for i, (_, cases) in enumerate(found) if len(cases) <= SECTION]
    filled = np.cumsum([len(found[i][1]) for i in short]) // SECTION
    for batch in np.unique(filled):
        some = [i for i, b in zip(short, filled) if b == batch]
        for i, audit in zip(some, least_audits(arcs, [found[i][1] for i in some], [START] * len(some))[0]):
            audits[i] = audit
    for i in set(range(len(found))) - set(short):
        parts, state = [], START
        for at in range(0, len(found[i][1]), SECTION):
            (part,), (state,) = least_audits(arcs, [found[i][1][at : at + SECTION]], [state])
            parts.append(part)
        audits[i] = "".join(parts)
    return [(cost, audit) for (cost, _), audit in zip(found, audits)]


JUDGED = "struct<blank:bigint,duplicate:bigint,truncated:bigint,illegal:bigint,cost:bigint,audit:string>"


def _judged(conversations: pa.Array) -> pa.Array:
    """Count the faults of each conversation's codes and find its repair."""
    all_codes = [x.as_py().encode() for x in conversations]
    rows = []
    legal = {(INITIALS.index(a), INITIALS.index(b)) for a, b in ("su", "ua", "au")}
    for codes, (cost, audit) in zip(all_codes, cheapest_repairs(all_codes)):
        kinds = np.frombuffer(codes, np.uint8) - 65
        pairs = np.bincount(kinds[:-1] % 4 * 4 + kinds[1:] % 4, minlength=16)
        faults = np.bincount(kinds // 4, minlength=4)
        illegal = len(codes) - 1 - sum(pairs[4 * a + b] for a, b in legal)
        rows.append((*map(int, faults[1:]), int(illegal), int(cost), audit))
    names = ("blank", "duplicate", "truncated", "illegal", "cost", "audit")
    columns = list(zip(*rows)) or [[]] * len(names)
    return pa.StructArray.from_arrays([pa.array(x, pa.string() if n == "audit" else pa.int64()) for n, x in zip(names, columns)], names)


class Writer:
    """Writes one conversation as its audit says, and hashes it."""

    def __init__(self, audit: str):
        self.edits, self.state, self.hash, self.first = iter(audit), START, sha256(), True

    def add(self, role: str, text: str) -> None:
        self.hash.update(f"{'' if self.first else chr(10)}{role}:{text}".encode())
        self.state, self.first = FOLLOWS[self.state][role[0]], False

    def wanted(self) -> str:
        return "user" if WANTED[self.state] == "u" else "assistant"

    def row(self, role: str, text: str) -> None:
        while (edit := next(self.edits)) == "I":
            self.add(self.wanted(), "")
        if edit != "D":
            self.add(role if edit == "K" else self.wanted(), text)

    def digest(self) -> str:
        for _ in self.edits:
            self.add(self.wanted(), "")
        return self.hash.hexdigest()


def _write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest each conversation from a plan row followed by its turns, one turn at a time."""
    writer, plan = None, None
    for batch in batches:
        done = []
        for i in range(batch.num_rows):
            if batch["plan"][i].is_valid:
                if writer:
                    done.append((*plan, writer.digest()))
                plan = batch["conv"][i], batch["plan"][i]
                writer = Writer(plan[1]["audit"].as_py())
            else:
                writer.row(batch["role"][i].as_py(), batch["text"][i].as_py())
        if done:
            yield _rows(done)
    if writer:
        yield _rows([(*plan, writer.digest())])


def _rows(done: list[tuple]) -> pa.RecordBatch:
    ids, plans, digests = zip(*done)
    return pa.RecordBatch.from_arrays([pa.array([x.as_py() for x in ids], ids[0].type), pa.array([x.as_py() for x in plans], plans[0].type), pa.array(digests)], ["conv", "plan", "sha"])


def repair(turns: DataFrame, listed: DataFrame | None = None, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The faults of every conversation and its cheapest repair, one row each.

    Rows (key, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256). ``gaps`` is the
    number of turn numbers missing between the first and the last. A row's first fault counts: blank, then
    duplicate (role and text seen earlier), then truncated (its last sign is none of ``.!?``). ``illegal``
    counts neighbours other than system-user, user-assistant and assistant-user. ``repaired_sha256`` is the
    digest of the repaired ``role:text`` lines.

    Turns stand by number, nulls first, then by role and a hash of the text. Null roles and texts count as one
    space. Rows without a key form a conversation of their own. ``listed`` names the conversations to report,
    by default those of ``turns``; one without turns has zeros, an empty audit and the digest of nothing.

    Faults are found on rows without their texts, which are spread by turn, so a conversation of any length is
    shared by many tasks. Its edits need one byte a turn in one place, as its audit does in the result. The
    digest is a single pass over the conversation's texts in order, which no method can divide; they are
    streamed, never held together.
    """
    space = F.lit(" ")
    rows = turns.select(F.col(key).alias("conv"), F.col(turn).alias("turn"), F.coalesce(role, space).alias("role"), F.coalesce(text, space).alias("text"))
    rows = rows.withColumn("digest", F.md5(F.col("text").cast("binary")))
    order = [F.col("conv"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("digest")]
    last = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    bare = materialize(rows.select("conv", "turn", "role", "digest", last.alias("last")))
    placed = materialize(bare.orderBy(*order).withColumn("at", F.monotonically_increasing_id()))
    firsts = placed.groupBy("conv", "role", "digest").agg(F.min("at").alias("first")).select("first")
    fault = F.when(F.col("last") == "", 1).when(F.col("first").isNull(), 2).when(~F.col("last").isin(*".!?"), 3).otherwise(0)
    initial = F.instr(F.lit(INITIALS), F.substring("role", 1, 1))
    code = F.char(65 + 4 * fault + F.when((F.col("role") == "") | (initial == 0), 3).otherwise(initial - 1))

    def joined(place: str, value: str):
        return F.array_join(F.sort_array(F.collect_list(F.struct(place, value)))[value], "")

    codes = (
        placed.join(firsts, F.col("at") == F.col("first"), "left").select("conv", "at", F.shiftright("at", 12).alias("block"), code.alias("code"))
        .groupBy("conv", "block").agg(joined("at", "code").alias("code"))
        .groupBy("conv").agg(joined("block", "code").alias("codes"))
    )
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("bigint")
    gaps = placed.groupBy(F.col("conv").alias("c")).agg(gaps.alias("gaps"))
    judged = F.arrow_udf(_judged, JUDGED)
    plans = codes.select("conv", judged("codes").alias("x")).join(gaps, F.col("conv").eqNullSafe(F.col("c"))).select("conv", F.struct("gaps", "x.*").alias("plan"))
    nothing = F.lit(None)
    stream = rows.withColumn("plan", nothing.cast(plans.schema["plan"].dataType)).unionByName(plans, allowMissingColumns=True)
    stream = stream.repartition("conv").sortWithinPartitions("conv", F.col("plan").isNull(), *order[1:]).select("conv", "plan", "role", "text")
    kind = plans.schema["plan"].dataType.simpleString()
    done = stream.mapInArrow(_write, f"conv {dict(rows.dtypes)['conv']}, plan {kind}, sha string").select("conv", "plan.*", F.col("sha").alias("repaired_sha256"))
    if listed is not None:
        ids = listed.select(F.col(key).alias("id")).distinct()
        done = ids.join(done, F.col("id").eqNullSafe(F.col("conv")), "left").drop("conv").withColumnRenamed("id", "conv")
    counts = [F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    empty = F.lit(sha256(b"").hexdigest())
    return done.select(F.col("conv").alias(key), *counts, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", empty).alias("repaired_sha256"))
