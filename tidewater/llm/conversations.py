"""Repair of conversations: turns that are blank, repeated, cut off or under the wrong role.

A sound conversation has an optional system turn and then user and assistant turns in
pairs, or is empty. The cheapest edits that make one sound are found per conversation by
dynamic programming over (turn, last role). Costs to the end are computed backwards but
kept only at every n-th turn, n being the square root of the conversation's length; walking
forward, each block's costs are computed again and the ASCII-least cheapest edit is taken.

Both jobs below shuffle rows by conversation and read each one as a stream. The first
carries no texts and keeps one byte per turn, no more than the conversation's edits take in
the result; the second reads the texts in order with these edits at hand.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, islice
from math import inf, isqrt
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.executor import ship_by_value

DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3
BLANK = r"\A[ \x09-\x0D]*\z"
TRUNCATED = r"[^.!? \x09-\x0D][ \x09-\x0D]*\z"
#: A turn's code is 4 * fault + role, a role being one of these initials.
ROLES = " sua"
SOUND, CUT_OFF, DUPLICATE, EMPTY = range(4)
# Where a conversation stands: at its start, or after a system, user or assistant turn. After
# each, the place that a user or assistant turn leads to; it may end at its start or after an assistant.
FOLLOWING = (2, 2, 3, 2)
AT_END = (0, inf, inf, 0)
COLUMNS = {"gaps": "bigint", "blank": "bigint", "duplicate": "bigint", "truncated": "bigint", "illegal": "bigint",
           "cost": "bigint", "audit": "string"}


def kept_place(place: int, role: int) -> int | None:
    """Where a turn kept under its role leads to, if it may stand there."""
    if role == 1:
        return 1 if place == 0 else None
    return FOLLOWING[place] if role == FOLLOWING[place] else None


def with_inserts(costs: list[float]) -> tuple[float, ...]:
    """Costs from each place if turns may also be inserted there."""
    start, system, user, assistant = costs
    assistant, user = min(assistant, INSERT_COST + user), min(user, INSERT_COST + assistant)
    return min(start, INSERT_COST + user), min(system, INSERT_COST + user), user, assistant


def turn_options(code: int, place: int, after: tuple[float, ...]) -> Iterator[tuple[str, float, int]]:
    """Edits of one turn in ASCII order of their letters: (letter, cost to the end, next place)."""
    fault, role = divmod(code, 4)
    yield DELETE, DELETE_COST + after[place], place
    if fault < DUPLICATE:
        extra = TRUNCATED_COST * (fault == CUT_OFF)
        kept = kept_place(place, role)
        if kept is not None:
            yield KEEP, extra + after[kept], kept
        yield REROLE, REROLE_COST + extra + after[FOLLOWING[place]], FOLLOWING[place]


def costs_before(code: int, after: tuple[float, ...]) -> tuple[float, ...]:
    return with_inserts([min(cost for _, cost, _ in turn_options(code, place, after)) for place in range(4)])


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of a conversation; of equally cheap ones, the
    ASCII-least."""
    size = isqrt(len(codes)) + 1
    costs, checkpoints = with_inserts(AT_END), {}
    for at in range(len(codes), -1, -1):
        if at < len(codes):
            costs = costs_before(codes[at], costs)
        if at % size == 0 or at == len(codes):
            checkpoints[at] = costs
    total, place, letters = costs[0], 0, bytearray()
    for begin in range(0, len(codes) + 1, size):
        end = min(begin + size, len(codes))
        block = [checkpoints[end]]
        for at in range(end - 1, begin - 1, -1):
            block.append(costs_before(codes[at], block[-1]))
        # the last block also holds what is inserted after the last turn
        for at in range(begin, end + (end == len(codes))):
            here = block[end - at]
            while True:
                turn = turn_options(codes[at], place, block[end - at - 1]) if at < len(codes) else ()
                insert = (INSERT, INSERT_COST + here[FOLLOWING[place]], FOLLOWING[place])
                tight = sorted(option for option in (*turn, insert) if option[1] == here[place])
                if at == len(codes) and AT_END[place] == here[place]:
                    break
                letter, _, place = tight[0]
                letters += letter.encode()
                if letter != INSERT:
                    break
        if end == len(codes):
            break
    return int(total), letters.decode()


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[pa.RecordBatch]]]:
    """Each conversation, named by the first column, with its rows in slices of batches."""
    def slices():
        for batch in batches:
            keys = batch.column(0).to_pylist()
            cuts = [0, *(i for i in range(1, len(keys)) if keys[i] != keys[i - 1]), len(keys)]
            for begin, end in zip(cuts, cuts[1:]):
                if end > begin:
                    yield keys[begin], batch.slice(begin, end - begin)

    for key, parts in groupby(slices(), itemgetter(0)):
        yield key, (part for _, part in parts)


def _in_order(rows: DataFrame, key: str, order: list[Column], run: Callable[[Iterator], Iterator[tuple]],
              schema: str) -> DataFrame:
    """What ``run`` makes of the rows of each task, where conversations lie one after another
    in the given order."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    made = StructType([rows.schema[key]])
    made = StructType(made.fields + StructType.fromDDL(schema).fields)
    arrow = to_arrow_schema(made)

    def batches(parts):
        found = run(parts)
        while block := list(islice(found, 1000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*block), arrow)], schema=arrow)

    return rows.repartition(key).sortWithinPartitions(key, *order).mapInArrow(batches, made)


def _turns(turns: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """Turns in the columns all steps use. Of different turns with one number, the order is
    fixed by role and the text's checksum."""
    return turns.select(F.col(key), F.col(turn).cast("bigint").alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
                        F.coalesce(text, F.lit("")).alias("text")).withColumn("digest", F.md5("text"))


def audit(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation with a turn: its faults and the cheapest edits that repair it.

    ``gaps`` counts the numbers missing between its least and greatest turn (null numbers come
    first and are ignored here). Each turn counts as blank, duplicate (role and text occurred
    earlier) or truncated (it ends without ``.``, ``!`` or ``?``), whichever comes first;
    ``illegal`` counts neighbours whose roles cannot follow each other. ``audit`` has a letter
    per edit: D deletes a turn, I inserts an empty one, K keeps and R moves one to the role that
    fits. Null roles and texts count as empty.
    """
    rows = _turns(turns, key, turn, role, text)
    earlier = Window.partitionBy(key, "role", "digest").orderBy(F.asc_nulls_first("turn"))
    fault = (F.when(F.col("text").rlike(BLANK), EMPTY).when(F.col("copy") > 1, DUPLICATE)
             .when(F.col("text").rlike(TRUNCATED), CUT_OFF).otherwise(SOUND))
    initial = F.greatest(F.instr(F.lit(ROLES), F.nullif(F.substring("role", 1, 1), F.lit(" "))), F.lit(1)) - 1
    # the text is reduced to what its faults need before rows are shuffled
    marks = rows.withColumn("text", F.when(F.col("text").rlike(BLANK), "").otherwise(
        F.when(F.col("text").rlike(TRUNCATED), "a").otherwise(".")))
    coded = marks.withColumn("copy", F.row_number().over(earlier)).select(
        key, "turn", "role", "digest", "copy", (4 * fault + F.coalesce(initial, F.lit(0))).cast("int").alias("code"))

    def run(batches):
        for name, parts in _conversations(batches):
            codes, least, last, numbers = bytearray(), None, None, 0
            for part in parts:
                codes += bytes(part.column("code").to_pylist())
                for number in part.column("turn").to_pylist():
                    if number is not None and number != last:
                        least, last, numbers = number if least is None else least, number, numbers + 1
            faults = [sum(codes.count(4 * fault + r) for r in range(4)) for fault in (EMPTY, DUPLICATE, CUT_OFF)]
            roles = bytes(c % 4 for c in codes)
            illegal = sum(pair not in ((1, 2), (2, 3), (3, 2)) for pair in zip(roles, islice(roles, 1, None)))
            yield name, last - least + 1 - numbers if numbers else 0, *faults, illegal, *cheapest_edits(codes)

    order = [F.asc_nulls_first("turn"), "role", "digest", "copy"]
    return _in_order(coded, key, order, run, ", ".join(f"{n} {t}" for n, t in COLUMNS.items()))


def edited(edits: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str, str]]:
    """(role, text, edit) of the turns that a conversation has after its edits."""
    last = ""
    for edit in edits:
        role, text = ("", "") if edit == INSERT else next(turns)
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = "assistant" if last == "u" else "user"
        last = role[:1]
        yield role, text, edit


def _with_edits(turns: DataFrame, audits: DataFrame, key: str, turn: str, role: str, text: str,
                results: Callable[[object, Iterator[tuple[str, str, str]]], Iterator[tuple]], schema: str) -> DataFrame:
    """What ``results`` makes of each repaired conversation. Its edits travel as its first row."""
    rows = _turns(turns, key, turn, role, text).withColumn("edits", F.lit(None).cast("string"))
    both = audits.select(key, F.col("audit").alias("edits")).unionByName(rows, allowMissingColumns=True)

    def run(batches):
        for name, parts in _conversations(batches):
            rows = chain.from_iterable(zip(*(part.column(c).to_pylist() for c in ("edits", "role", "text"))) for part in parts)
            edits = next(rows)[0]
            yield from results(name, edited(edits, (row[1:] for row in rows)))

    order = [F.col("edits").isNull(), F.asc_nulls_first("turn"), "role", "digest"]
    return _in_order(both.select(key, "edits", "turn", "role", "digest", "text"), key, order, run, schema)


def repair(turns: DataFrame, audits: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
           text: str = "text") -> DataFrame:
    """The turns of all conversations after the edits that ``audit`` found: ``place`` from 0, role,
    text and the edit that gave the turn."""
    def results(name, found):
        return ((name, place, *row) for place, row in enumerate(found))

    return _with_edits(turns, audits, key, turn, role, text, results, "place bigint, role string, text string, edit string")


def repaired_checksums(turns: DataFrame, audits: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                       text: str = "text") -> DataFrame:
    """SHA-256 of each conversation as ``repair`` gives it, written ``role:text`` with a line feed
    between turns, as ``repaired_sha256``."""
    def results(name, found):
        checksum, between = hashlib.sha256(), b""
        for role_name, content, _ in found:
            checksum.update(between + f"{role_name}:{content}".encode())
            between = b"\n"
        yield name, checksum.hexdigest()

    return _with_edits(turns, audits, key, turn, role, text, results, "repaired_sha256 string")


ship_by_value(__name__)
