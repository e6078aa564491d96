"""Repair conversations so that, after an optional system turn, user and assistant take turns.

The cheapest edits are found by weighted CYK parsing.  A symbol of the repair grammar stands for the way from one
last speaker to another, and a cell holds, for a span of turns, the cheapest edits of every symbol.  Each symbol is
made of two others that meet in a speaker (Chomsky normal form), at whatever turn the span is cut, so one cut per
span finds the best edits and spans double in length from one level to the next.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, reduce
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from tablekit.llm.common import small_side
from tablekit.session import materialize

#: Who may speak after whom; "" is the start.
MAY_FOLLOW = {"": "su", "s": "u", "u": "a", "a": "u"}
#: Speakers after which a conversation may end.
ENDS = ("", "a")
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: Turn numbers that are read by one task; longer conversations are spread over several.
SPAN = 4096
WHITE = " \t\n\x0b\x0c\r"
ROLES = {"s": "system", "u": "user", "a": "assistant"}

Cell = dict[tuple[str, str], tuple[int, str]]


def join(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans: least cost, then the edits that sort first.

    Edits of equal cost over one span are never the start of one another, so the order holds in longer spans.
    """
    out: Cell = {}
    for (start, middle), (cost, audit) in left.items():
        for (meets, end), (more, rest) in right.items():
            if meets == middle:
                found = (cost + more, audit + rest)
                if (start, end) not in out or found < out[start, end]:
                    out[start, end] = found
    return out


@cache
def inserted() -> Cell:
    """Turns that may be added between any two: none, one or two; more would only go round in a circle."""
    one: Cell = {(s, s): (0, "") for s in MAY_FOLLOW}
    one |= {(s, r): (INSERT, "I") for s, after in MAY_FOLLOW.items() for r in after if r != "s"}
    return join(one, one)


@cache
def turn_cell(role: str, fault: str) -> Cell:
    """A single turn: deleted, kept or given another role, with turns added around it."""
    cell: Cell = {(s, s): (DELETE, "D") for s in MAY_FOLLOW}
    if fault not in "bd":
        extra = TRUNCATED if fault == "t" else 0
        for s, after in MAY_FOLLOW.items():
            cell |= {(s, r): (REROLE + extra, "R") for r in after if r != "s"}
            if role in after:
                cell[s, role] = (extra, "K")
    return join(join(inserted(), cell), inserted())


def cheapest_edits(roles: str, faults: str) -> tuple[int, str]:
    """Cost and audit (K keep, R rerole, D delete, I insert) for turns given by role initials and faults.

    Faults are b (blank), d (duplicate), t (truncated) or ``.`` (none).
    """
    cells = [turn_cell(*turn) for turn in zip(roles, faults)]
    while len(cells) > 1:
        cells = [reduce(join, cells[i:i + 2]) for i in range(0, len(cells), 2)]
    return min(cells[0]["", end] for end in ENDS if ("", end) in cells[0]) if cells else (0, "")


@cache
def speaker_after(before: str, edit: str, role: str) -> str:
    """Whose turn the edited one is; a deleted turn leaves the last speaker."""
    if edit in "DK":
        return before if edit == "D" else role
    return next(r for r in MAY_FOLLOW[before] if r != "s")


def cut(audit: str, roles: list[str]) -> list[tuple[str, str]]:
    """The audit in pieces for consecutive groups of turns, each with the last speaker before it.

    Turns added between two groups belong to the later one, those at the end to the last.
    """
    out, at, before = [], 0, ""
    for i, group in enumerate(roles):
        start, first, left = at, before, len(group)
        while at < len(audit) and (left or i == len(roles) - 1):
            taken = audit[at] != "I"
            before = speaker_after(before, audit[at], group[len(group) - left] if taken else "")
            left -= taken
            at += 1
        out.append((first, audit[start:at]))
    return out


def prepared(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """The columns that count, what decides the order of turns, and each turn's span."""
    text, role = F.coalesce(F.col(text_col), F.lit(" ")), F.coalesce(F.col(role_col), F.lit(" "))
    turn = F.col(turn_col).cast("long")
    return turns.select(
        F.col(id_col).alias("conv_id"), F.coalesce(F.floor(turn / SPAN), F.lit(-(1 << 60))).alias("span"), turn.alias("turn"),
        role.alias("role"), F.substring(text, 1, 32).alias("start"),
        F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")).alias("digest"), text.alias("text"))


ORDER = ["turn", "role", "start", "digest"]


def marked(rows: DataFrame) -> DataFrame:
    """One row per distinct turn of each conversation: how often it stands there, and its first fault."""
    body = F.rtrim("text", F.lit(WHITE))
    end = F.when(body == "", "b").when(F.substring(body, -1, 1).isin(".", "!", "?"), ".").otherwise("t")
    distinct = materialize(rows.withColumn("fault", end).groupBy("conv_id", "span", *ORDER, "fault").agg(F.count(F.lit(1)).alias("copies")))
    said = F.struct("conv_id", "digest")
    again = small_side(distinct.groupBy(said.alias("said")).agg(F.min(F.struct("turn")).alias("first"), F.count(F.lit(1)).alias("n"))
                       .where("n > 1").drop("n"))
    seen: Column = F.struct("turn") > F.col("first")
    return distinct.withColumn("said", said).join(again, "said", "left").select(
        "conv_id", "span", *ORDER, "fault", "copies", F.coalesce(seen, F.lit(False)).alias("seen"))


def _span_codes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Role initials and faults of each span as one character per turn; rows come sorted."""
    columns = ["conv_id", "span", "turn", "role", "fault", "copies", "seen"]
    rows = (row for batch in batches for row in zip(*(batch[c].astype(object).where(batch[c].notna(), None) for c in columns)))
    found = []
    for (conv, span), group in groupby(rows, key=lambda row: row[:2]):
        roles, faults, least, most, turns = [], [], None, None, 0
        for _, _, turn, role, fault, copies, seen in group:
            initial = role[:1] if role[:1] in ROLES else "o"
            roles.append(initial * copies)
            faults.append("b" * copies if fault == "b" else ("d" if seen else fault) + "d" * (copies - 1))
            if turn is not None and turn != most:
                least, most, turns = turn if least is None else least, turn, turns + 1
        found.append((conv, span, "".join(roles), "".join(faults), least, most, turns))
        if len(found) == 1000:
            yield _span_frame(found)
            found = []
    yield _span_frame(found)


def _span_frame(found: list[tuple]) -> pd.DataFrame:
    out = pd.DataFrame(found, columns=["conv_id", "span", "roles", "faults", "least", "most", "turns"], dtype=object)
    return out.astype({"least": "Int64", "most": "Int64"})


def _reports(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The edits of each conversation from its spans' codes, with counts of its faults."""
    for batch in batches:
        out = []
        for spans in batch["spans"]:
            roles, faults = [s["roles"] for s in spans], "".join(s["faults"] for s in spans)
            whole = "".join(roles)
            cost, audit = cheapest_edits(whole, faults)
            out.append((*(faults.count(f) for f in "bdt"), sum(a + b not in ("su", "ua", "au") for a, b in zip(whole, whole[1:])),
                        cost, audit, [{"span": s["span"], "before": b, "audit": a} for s, (b, a) in zip(spans, cut(audit, roles))]))
        found = pd.DataFrame(out, columns=["blank", "duplicate", "truncated", "illegal", "cost", "audit", "pieces"])
        yield pd.concat([batch[["conv_id", "gaps"]].reset_index(drop=True), found], axis=1)


def find_repairs(rows: DataFrame) -> DataFrame:
    kind = rows.schema["conv_id"].dataType.simpleString()
    spans = marked(rows).repartition("conv_id", "span").sortWithinPartitions("conv_id", "span", *ORDER).mapInPandas(
        _span_codes, f"conv_id {kind}, span long, roles string, faults string, least long, most long, turns long")
    # A set number of partitions: Spark would merge them by their few bytes, but parsing costs time.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    whole = spans.repartition(tasks, "conv_id").groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("span", "roles", "faults"))).alias("spans"),
        F.coalesce(F.max("most") - F.min("least") + 1 - F.sum("turns"), F.lit(0)).alias("gaps"))
    return materialize(whole.mapInPandas(_reports, f"""
        conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string,
        pieces array<struct<span: long, before: string, audit: string>>"""))


def _edited(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Apply a span's edits, which come before its turns, to one turn after the other."""
    conv = span = None
    audit, before, at, place = "", "", 0, 0
    names = ["conv_id", "span", "place", "turn", "role", "text", "edit"]
    for batch in batches:
        out = []

        def added() -> None:
            nonlocal at, before, place
            while at < len(audit) and audit[at] == "I":
                before = speaker_after(before, "I", "")
                out.append((conv, span, place, None, ROLES[before], "", "I"))
                at, place = at + 1, place + 1

        columns = (batch[c].astype(object).where(batch[c].notna(), None) for c in ("conv_id", "span", "audit", "before", "turn", "role", "text"))
        for row in zip(*columns):
            if row[2] is not None:
                conv, span, audit, before = row[:4]
                at = place = 0
                added()
                continue
            edit, role = audit[at], row[5]
            before = speaker_after(before, edit, role[:1])
            if edit != "D":
                out.append((conv, span, place, row[4], ROLES[before] if edit == "R" else role, row[6], edit))
                place += 1
            at += 1
            added()
        yield pd.DataFrame(out, columns=names, dtype=object).astype({"turn": "Int64"})


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """The repaired turns, and a report with one row per conversation.

    Turns are taken in order of their number, those without one first; turns that share a number are ordered by
    role and text.  A turn's first fault counts: *blank* (nothing but white space), *duplicate* (role and text
    were there before) or *truncated* (does not end in a full stop, exclamation or question mark).  Blank and
    duplicate turns have to be deleted (cost 3).  Others can be kept (0), given to the user or the assistant (2)
    or deleted (3); a truncated one that stays costs 1 more.  Empty user or assistant turns can be added (2).
    The cheapest edits win after which at most one system turn is followed by user and assistant in turns, or
    nothing is left; of equally cheap ones, those whose initials sort first.

    Repaired turns: conv_id, span, place (their order inside the conversation), turn (null if added), role, text
    and edit.  Report: conv_id, gaps (turn numbers missing between the first and the last), blank, duplicate,
    truncated, illegal (neighbours that may not follow each other), cost, audit (the edits' initials) and pieces
    (the audit by span).

    A null role or text counts as one space; turns without a conversation id form one conversation.  Repeated
    rows are duplicates.  An empty table gives no rows.  Long conversations are read span by span; only one
    character per turn comes together in one place.
    """
    rows = prepared(turns, id_col, turn_col, role_col, text_col)
    report = find_repairs(rows)
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    edits = report.select("conv_id", F.explode("pieces").alias("piece")).select("conv_id", "piece.*")
    both = edits.unionByName(rows, allowMissingColumns=True)
    repaired = (
        both.repartition("conv_id", "span")
        .sortWithinPartitions("conv_id", "span", F.col("audit").isNull(), *ORDER)
        .select("conv_id", "span", "audit", "before", "turn", "role", "text")
        .mapInPandas(_edited, f"conv_id {kinds['conv_id']}, span long, place long, turn long, role string, text string, edit string"))
    return repaired, report


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's ``role:text`` lines, joined by newlines.

    A digest has to read a conversation in order, so one task does, line by line and without holding them.
    """
    kind = repaired.schema["conv_id"].dataType.simpleString()

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, digest = None, None
        for batch in batches:
            out = []
            for here, line in zip(batch["conv_id"].astype(object).where(batch["conv_id"].notna(), None), batch["line"]):
                if digest is None or here != conv:
                    if digest is not None:
                        out.append((conv, digest.hexdigest()))
                    conv, digest = here, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(line.encode())
            yield pd.DataFrame(out, columns=["conv_id", "sha256"], dtype=object)
        if digest is not None:
            yield pd.DataFrame([(conv, digest.hexdigest())], columns=["conv_id", "sha256"], dtype=object)

    return (repaired.repartition("conv_id").sortWithinPartitions("conv_id", "span", "place")
            .select("conv_id", F.concat("role", F.lit(":"), "text").alias("line")).mapInPandas(each, f"conv_id {kind}, sha256 string"))
