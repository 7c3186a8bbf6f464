"""Repair of conversations whose turns are missing, repeated, cut short or in the wrong order of roles.

A whole conversation is ``(system)? (user assistant)+``, or nothing. Its cheapest repair is a lightest derivation:
an item says how many turns are done and which role must follow, each edit derives further items, and an
agenda pops items in order of (cost, audit) until the goal item is final. The audit names the edits in order.

Turns are reduced to one character for their role and one for their fault before they are gathered, so the search
reads two short strings for each conversation, however long its texts are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanflow.llm.common import WORD_PATTERN
from scanflow.session import stored

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
#: What each edit costs; a turn that stays cut short costs ``TRUNCATED_COST`` more.
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3

#: Role that may follow at each point, by its initial, and the point it leads to.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
FOLLOWS = {START: {"s": AFTER_SYSTEM, "u": AFTER_USER}, AFTER_SYSTEM: {"u": AFTER_USER},
           AFTER_USER: {"a": AFTER_ASSISTANT}, AFTER_ASSISTANT: {"u": AFTER_USER}}
WHOLE = (START, AFTER_ASSISTANT)
ROLES = {"u": "user", "a": "assistant"}

#: Turns searched by one agenda. Longer conversations are joined from the spans of such blocks.
BLOCK_TURNS = 64
_SPACE = " \t\n\x0b\x0c\r"
_HEAD = 32


def _next_role(point: int) -> str:
    """Initial of the role that an edit gives a turn at this point: user or assistant."""
    return "a" if point == AFTER_USER else "u"


def finished(roles: str, faults: str, start: int) -> Iterator[tuple[int, str, int]]:
    """Items after the last turn as the agenda finalises them: (cost, audit, point), the lightest first.

    Every edit adds to the cost or leaves it and makes the audit longer, so no item is lighter than the one
    it derives from, and the first derivation popped for an item is its lightest.
    """
    agenda, final = [(0, "", 0, start)], set()
    while agenda:
        cost, audit, turn, point = heappop(agenda)
        if (turn, point) in final:
            continue
        final.add((turn, point))
        given = FOLLOWS[point][_next_role(point)]
        heappush(agenda, (cost + COSTS[INSERT], audit + INSERT, turn, given))
        if turn == len(roles):
            yield cost, audit, point
            continue
        role, fault = roles[turn], faults[turn]
        heappush(agenda, (cost + COSTS[DELETE], audit + DELETE, turn + 1, point))
        if fault not in "bd":
            stays = cost + TRUNCATED_COST * (fault == "t")
            heappush(agenda, (stays + COSTS[REROLE], audit + REROLE, turn + 1, given))
            if role in FOLLOWS[point]:
                heappush(agenda, (stays + COSTS[KEEP], audit + KEEP, turn + 1, FOLLOWS[point][role]))


@lru_cache(maxsize=20_000)
def _block(roles: str, faults: str) -> dict[tuple[int, int], tuple[int, str]]:
    return {(start, end): (cost, audit) for start in FOLLOWS for cost, audit, end in finished(roles, faults, start)}


def _span(roles: str, faults: str) -> dict[tuple[int, int], tuple[int, str]]:
    """Lightest (cost, audit) from each point before a stretch of turns to each point after it."""
    if len(roles) <= BLOCK_TURNS:
        return _block(roles, faults)
    half = len(roles) // 2
    left, right = _span(roles[:half], faults[:half]), _span(roles[half:], faults[half:])
    joined: dict[tuple[int, int], tuple[int, str]] = {}
    for (start, middle), (cost, audit) in left.items():
        for end in FOLLOWS:
            if (middle, end) in right:
                more, rest = right[middle, end]
                whole = cost + more, audit + rest
                joined[start, end] = min(joined.get((start, end), whole), whole)
    return joined


@lru_cache(maxsize=20_000)
def _short_repair(roles: str, faults: str) -> tuple[int, str]:
    return next((cost, audit) for cost, audit, point in finished(roles, faults, START) if point in WHOLE)


def cheapest_repair(roles: str, faults: str) -> tuple[int, str]:
    """Cost and audit of the cheapest edits that make a conversation whole; of equal costs, the least audit."""
    if len(roles) <= BLOCK_TURNS:
        return _short_repair(roles, faults)
    spans = _span(roles, faults)
    return min(spans[START, end] for end in WHOLE if (START, end) in spans)


def _ordered(turns: DataFrame) -> DataFrame:
    """Turns with the columns that order them: turn (null first), role, the text's first characters and its hash."""
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    return turns.where("conv_id is not null").select(
        "conv_id", "turn", role.alias("role"), F.left(text, F.lit(_HEAD)).alias("head"), F.xxhash64(text).alias("key"),
        text.alias("text"))


def _fault(text: Column) -> Column:
    last = F.right(F.rtrim(text, F.lit(_SPACE)), F.lit(1))
    return F.when(~text.rlike(WORD_PATTERN), "b").when(~last.isin(".", "!", "?"), "t").otherwise(".")


def turn_codes(turns: DataFrame) -> DataFrame:
    """Each conversation as two strings: ``roles`` (s, u, a, or x for others) and ``faults``, a character per turn.

    Faults are b (blank), d (role and text seen earlier), t (cut short) or a dot. ``gaps`` counts turn numbers missing
    between the smallest and the largest. Turns are gathered in two steps, first by ranges of the common order.
    """
    order = ["conv_id", "turn", "role", "head", "key"]
    rows = _ordered(turns).select(*order, _fault(F.col("text")).alias("fault"), F.lit(1).alias("n"), F.lit(0).alias("first"))
    # The earliest of equal turns is marked by adding a row for it, not by a join on what may be very frequent.
    earliest = (rows.groupBy("conv_id", "role", "key", "head", "fault").agg(F.min(F.struct("turn")).alias("at"))
                .select("conv_id", "at.turn", "role", "head", "key", "fault", F.lit(0).alias("n"), F.lit(1).alias("first")))
    same = rows.unionByName(earliest).groupBy(*order, "fault").agg(F.sum("n").cast("int").alias("n"), F.max("first").alias("first"))
    seen = F.expr("case when fault = 'b' then repeat('b', n) when first = 1 then concat(fault, repeat('d', n - 1)) "
                  "else repeat('d', n) end")
    initial = F.left("role", F.lit(1))
    coded = (same.withColumn("initial", F.when(initial.isin("s", "u", "a"), initial).otherwise("x"))
             .select(*order, F.expr("repeat(initial, n)").alias("roles"), seen.alias("faults")))
    ranges = (coded.repartitionByRange(*order).withColumn("range", F.spark_partition_id())
              .groupBy("conv_id", "range")
              .agg(F.array_sort(F.collect_list(F.struct("turn", "role", "head", "key", "roles", "faults"))).alias("turns"),
                   F.min("turn").alias("low"), F.max("turn").alias("high"))
              .select("conv_id", F.struct(
                  "range", "low", "high", F.array_join("turns.roles", "").alias("roles"),
                  F.array_join("turns.faults", "").alias("faults"),
                  F.size(F.array_distinct(F.array_compact("turns.turn"))).alias("distinct")).alias("part")))
    whole = ranges.groupBy("conv_id").agg(F.array_sort(F.collect_list("part")).alias("parts"),
                                          F.min("part.low").alias("low"), F.max("part.high").alias("high"))
    # A turn number at a border of two ranges was counted in both.
    distinct = F.expr("aggregate(parts, 0L, (n, p) -> n + p.distinct) - size(filter(parts, (p, i) -> i > 0 and p.low = parts[i - 1].high))")
    return whole.select("conv_id", F.coalesce(F.col("high") - F.col("low") + 1 - distinct, F.lit(0)).alias("gaps"),
                        F.array_join("parts.roles", "").alias("roles"), F.array_join("parts.faults", "").alias("faults"))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation, one row each.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns go by number, nulls first; turns of one number by
    role, then text. A null role or text counts as one space, repeated rows are turns of their own, rows
    without ``conv_id`` are left out, and other columns are not read. Returns ``conv_id``, ``gaps``, ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbouring
    roles that can't follow each other), ``cost`` and ``audit``, one letter per edit.
    """
    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [cheapest_repair(roles, faults) for roles, faults in zip(batch["roles"], batch["faults"])]
            yield batch.assign(cost=[cost for cost, _ in found], audit=[audit for _, audit in found])

    coded = turn_codes(turns)
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in coded.schema)
    count = lambda pattern, column: F.regexp_count(column, F.lit(pattern)).cast("long")
    return coded.mapInPandas(repair, f"{columns}, cost long, audit string").select(
        "conv_id", "gaps", count("b", "faults").alias("blank"), count("d", "faults").alias("duplicate"),
        count("t", "faults").alias("truncated"),
        (F.length("roles") - 1 - count("(?=su|ua|au)", "roles")).alias("illegal"), "cost", "audit")


class _Edits:
    """The edits of one conversation, taken turn by turn."""

    def __init__(self, audit: str):
        self.letters, self.point, self.edit = iter(audit), START, ""

    def follow(self, initial: str) -> str:
        self.point = FOLLOWS[self.point][initial]
        return ROLES.get(initial, "")

    def inserted(self) -> Iterator[str]:
        """Roles inserted before the next given turn or at the end; ``edit`` is then that turn's own."""
        self.edit = next(self.letters, "")
        while self.edit == INSERT:
            yield self.follow(_next_role(self.point))
            self.edit = next(self.letters, "")


def _repaired(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, str | None, str]]:
    """Conversation, role and text of each repaired turn in order; a row without a role ends each conversation.

    The rows of a conversation start with its audit, and its given turns follow.
    """
    conversation, edits = None, _Edits("")
    for batch in batches:
        for conv_id, audit, role, text in zip(batch["conv_id"], batch["audit"], batch["role"], batch["text"]):
            if conversation is not None:
                yield from ((conversation, new, "") for new in edits.inserted())
            if audit is not None:
                if conversation is not None:
                    yield conversation, None, ""
                conversation, edits = conv_id, _Edits(audit)
            elif edits.edit == KEEP:
                edits.follow(role[:1])
                yield conversation, role, text
            elif edits.edit == REROLE:
                yield conversation, edits.follow(_next_role(edits.point)), text
    if conversation is not None:
        yield from ((conversation, new, "") for new in edits.inserted())
        yield conversation, None, ""


def _with_audits(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """Turns of each conversation behind a row with its audit, in order within a partition.

    Python reads them as a stream, so a task holds one batch of turns, however long a conversation is.
    """
    order = ["turn", "role", "head", "key"]
    nothing = [F.lit(None).cast(t).alias(c) for c, t in (("turn", "long"), ("role", "string"), ("head", "string"),
                                                         ("key", "long"), ("text", "string"))]
    given = _ordered(turns).withColumn("audit", F.lit(None).cast("string")).withColumn("given", F.lit(1))
    audits = repairs.select("conv_id", *nothing, "audit", F.lit(0).alias("given"))
    return (audits.unionByName(given).repartition("conv_id").sortWithinPartitions("conv_id", "given", *order)
            .select("conv_id", "audit", "role", "text"))


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """All turns after the repair: ``conv_id``, ``turn`` (from 0), ``role``, ``text``. Inserted turns are empty.

    ``repairs`` is the result of :func:`repair_conversations` for the same ``turns``.
    """
    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, place, size = [], 0, 0
        for conv_id, role, text in _repaired(batches):
            if role is None:
                place = 0
                continue
            rows.append((conv_id, place, role, text))
            place, size = place + 1, size + len(text)
            if size > 1 << 22 or len(rows) > 10_000:
                yield pd.DataFrame(rows, columns=["conv_id", "turn", "role", "text"])
                rows, size = [], 0
        yield pd.DataFrame(rows, columns=["conv_id", "turn", "role", "text"])

    return _with_audits(turns, repairs).mapInPandas(apply, "conv_id long, turn long, role string, text string")


def conversation_digests(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """``conv_id`` and ``repaired_sha256``, a hash of the repaired turns as ``role:text`` joined by line feeds."""
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, running, parts = [], hashlib.sha256(), 0
        for conv_id, role, text in _repaired(batches):
            if role is not None:
                running.update(f"{chr(10) * (parts > 0)}{role}:{text}".encode())
                parts += 1
                continue
            rows.append((conv_id, running.hexdigest()))
            running, parts = hashlib.sha256(), 0
            if len(rows) > 10_000:
                yield pd.DataFrame(rows, columns=["conv_id", "repaired_sha256"])
                rows = []
        yield pd.DataFrame(rows, columns=["conv_id", "repaired_sha256"])

    return _with_audits(turns, repairs).mapInPandas(digest, "conv_id long, repaired_sha256 string")


def digest_repairs(turns: DataFrame) -> DataFrame:
    """Every conversation's repair with the hash of its repaired turns."""
    repairs = stored(repair_conversations(turns))
    return repairs.join(conversation_digests(turns, repairs), "conv_id")
