"""Patterns that users declare: stages of rows that follow each other within a key.

A pattern is a list of stages.  Every row that fits the first stage starts a
match of its own; from there the next row of the pattern is always the first
one that fits.  ``match_pattern`` looks for it in a table, ``pattern_step``
follows it on a stream; both give the same matches.

In a table a pattern becomes reverse scans, one per row that it may take.
Going backwards, each row learns how a match could end if it came next, so
there is neither an automaton that needs a whole key in one task nor a join on
a row that many matches share.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventide.operators.scan import Agg, plan_buckets, prefix_aggregate

MATCHED, TIMEOUT = "matched", "timeout"


@dataclass(frozen=True)
class Stage:
    """``least`` to ``most`` rows for which the SQL condition ``when`` holds.

    With ``strict`` the stage follows the one before directly, with
    ``adjacent`` its own rows follow each other directly; otherwise other rows
    may lie between.  Each number of rows gives a match of its own.

    ``most=None``, for a first stage only, makes it a series: all rows directly
    before the next stage, as far back as the time limit reaches, in one match.
    """

    name: str
    when: str
    least: int = 1
    most: int | None = 1
    strict: bool = False
    adjacent: bool = False


def check(stages: list[Stage], within: int | None, timeouts: bool) -> None:
    """Raise ``ValueError`` for patterns that have no defined result."""
    series = stages[0].most is None
    if len({s.name for s in stages}) < len(stages) or any(s.least < 1 or (s.most or s.least) < s.least for s in stages):
        raise ValueError("stages need different names and 1 <= least <= most")
    if any(s.most is None for s in stages[1:]) or (series and len(stages) == 1):
        raise ValueError("only a first stage with another behind it may leave most open")
    if timeouts and (series or within is None):
        raise ValueError("timeouts need a time limit and a first stage with a bounded number of rows")


def output_schema(df: DataFrame, keys: list[str], stages: list[Stage]) -> str:
    """Columns of the matches: the key, status, times, and each stage's first and last row and their number."""
    marks = ", ".join(f"{s.name}_first bigint, {s.name}_last bigint, {s.name}_count int" for s in stages)
    return ", ".join(f"{k} {df.schema[k].dataType.simpleString()}" for k in keys) + f", status string, start_time bigint, end_time bigint, {marks}"


def _fits(stage: Stage) -> Column:
    return F.coalesce(F.expr(stage.when), F.lit(False))


def match_pattern(df: DataFrame, keys: list[str], time: str, order: str, stages: list[Stage], within: int | None = None, timeouts: bool = False) -> DataFrame:
    """All matches of a pattern, rows of a key being taken by ``time`` (a whole number), then ``order``.

    A match spans less than ``within``, in units of ``time``.  ``order`` tells
    rows apart and names them in the result: status, start_time, end_time, and
    for each stage ``<name>_first``, ``<name>_last`` and ``<name>_count``.

    With ``timeouts`` there is also a row of status 'timeout' for each start
    whose next row didn't come in time, with end_time when the limit ran out;
    one that was broken off in time by a row out of place gives nothing.

    Null keys form a group; a condition that is null doesn't hold; rows
    without a time or order take no part.
    """
    check(stages, within, timeouts)
    series = stages[0].most is None
    schema = StructType.fromDDL(output_schema(df, keys, stages))
    flags = [_fits(s).alias(f"_is{i}") for i, s in enumerate(stages)]
    rows = df.where(F.col(time).isNotNull() & F.col(order).isNotNull())
    rows = rows.select(F.struct(*keys).alias("_key"), F.col(time).cast("long").alias("_t"), F.col(order).cast("long").alias("_o"), *flags)
    buckets = plan_buckets(rows, "_t")
    marks = [f.name for f in schema if f.name not in keys][3:]
    blank = F.struct(*[F.lit(None).cast(schema[m].dataType).alias(m) for m in marks], *[F.lit(None).cast("long").alias(c) for c in ("_end", "_broke")])
    nothing = F.array().cast(f"array<struct<{', '.join(f'{m}: {schema[m].dataType.simpleString()}' for m in marks)}, _end: bigint, _broke: bigint>>")

    def following(name: str, flag: str, endings: str, direct: bool) -> Agg:
        """The next row that fits, with its endings; if it must be the very next row, null endings say it doesn't fit."""
        if direct:
            row = F.struct("_t", "_o", F.when(F.col(flag), F.col(endings)).alias("v"))
        else:
            row = F.when(F.col(flag), F.struct("_t", "_o", F.col(endings).alias("v")))
        return Agg(name, "min", row, inclusive=False, reverse=True)

    entry = None  # the column of endings for rows that enter the stage behind
    for i in range(len(stages) - 1, int(series) - 1, -1):
        stage, flag, later = stages[i], f"_is{i}", None
        for m in range(stage.most, 0, -1):
            aggs = [following("_more", flag, later, stage.adjacent)] if later else []
            if entry and m >= stage.least:
                aggs.append(following("_next", f"_is{i + 1}", entry, stages[i + 1].strict))
            if aggs:
                rows = prefix_aggregate(rows, ["_key"], ["_t", "_o"], aggs, buckets, keep_bucket=True)
            here = lambda c: c.withField(f"{stage.name}_last", F.col("_o")).withField(f"{stage.name}_count", F.lit(m))
            open_end = lambda nxt: F.array(here(blank).withField("_broke", nxt["_t"])) if timeouts else nothing
            found = []
            if m >= stage.least and entry:
                nxt = F.col("_next")
                found.append(F.when(nxt["v"].isNull(), open_end(nxt)).otherwise(F.transform(nxt["v"], here)))
            elif m >= stage.least:
                found.append(F.array(here(blank).withField("_end", F.col("_t"))))
            if later:
                more = F.col("_more")
                found.append(F.when(more["v"].isNull(), open_end(more) if m < stage.least else nothing).otherwise(more["v"]))
            every = F.concat(*found)
            if m == 1:
                every = F.transform(every, lambda c: c.withField(f"{stage.name}_first", F.col("_o")))
            later = f"_v{i}_{m}"
            rows = rows.withColumn(later, F.when(F.col(flag), every)).drop("_more", "_next")
        entry = later

    key = [F.col("_key")[k].alias(k) for k in keys]
    if series:
        # The first row that isn't of the series must enter the next stage.
        after = Agg("_next", "min", F.when(~F.col("_is0"), F.struct("_t", "_o", F.when(F.col("_is1"), F.col(entry)).alias("v"))), inclusive=False, reverse=True)
        members = prefix_aggregate(rows, ["_key"], ["_t", "_o"], [after], buckets).where("_is0")
        members = members.select("_key", "_t", "_o", F.explode("_next.v").alias("m"))
        if within is not None:
            members = members.where(F.col("m._end") - F.col("_t") < within)
        name = stages[0].name
        whole = members.groupBy("_key", "m").agg(F.min(F.struct("_t", "_o")).alias("a"), F.max(F.struct("_t", "_o")).alias("z"), F.count("*").cast("int").alias("n"))
        own = {f"{name}_first": F.col("a._o"), f"{name}_last": F.col("z._o"), f"{name}_count": F.col("n")}
        return whole.where(F.col("n") >= stages[0].least).select(
            *key, F.lit(MATCHED).alias("status"), F.col("a._t").alias("start_time"), F.col("m._end").alias("end_time"), *[own.get(c, F.col(f"m.{c}")).alias(c) for c in marks]
        )

    found = rows.where("_is0").select("_key", "_t", F.explode(entry).alias("m"))
    limit = F.lit(within).cast("long") + F.col("_t")
    status = F.lit(MATCHED) if within is None else F.when(F.col("m._end") < limit, MATCHED)
    if timeouts:
        status = status.when(F.coalesce("m._end", "m._broke", limit) >= limit, TIMEOUT)
    found = found.withColumn("status", status).where("status IS NOT NULL")
    end = F.when(F.col("status") == MATCHED, F.col("m._end")).otherwise(limit)
    result = found.select(*key, "status", F.col("_t").alias("start_time"), end.alias("end_time"), *[f"m.{c}" for c in marks])
    if timeouts:
        # A start that ran out does so once, and tells only of itself.
        told = [c for c in marks if c != f"{stages[0].name}_first"]
        result = result.withColumns({c: F.when(F.col("status") == MATCHED, F.col(c)) for c in told}).distinct()
    return result


def stage_flags(stages: list[Stage]) -> Column:
    """Which stages a row fits, as text of 0 and 1."""
    return F.concat(*[_fits(s).cast("int").cast("string") for s in stages])


def pattern_step(stages: list[Stage], within: int | None = None, timeouts: bool = False):
    """The same pattern as a step for keyed streams, for rows (order, time, stage flags) in order of time.

    State holds the matches that are under way: what each waits for, where it
    started, and the marks of its stages so far.
    """
    check(stages, within, timeouts)
    series = stages[0].most is None

    def step(key, state, rows, now):
        waits, run = state or ([], [])
        out, given = [], set()

        def tell(status: str, start: int, end: int, marks: list) -> None:
            row = (*key, status, start, end, *marks)
            if status == MATCHED or row not in given:
                given.add(row)
                out.append(row)

        def ran_out(starts: list, i: int, m: int, more: bool, marks: list) -> None:
            if timeouts and not (more and m >= stages[i].least):
                tell(TIMEOUT, starts[0][0], starts[0][0] + within, [marks[0]] + [None] * (len(marks) - 1))

        def arrive(i: int, m: int, starts: list, marks: list, t: int, o: int) -> None:
            marks = marks[:]
            marks[3 * i : 3 * i + 3] = [o if m == 1 else marks[3 * i], o, m]
            if i == len(stages) - 1 and m >= stages[i].least:
                members = [s for s in starts if within is None or t - s[0] < within]
                if series and len(members) >= stages[0].least:
                    tell(MATCHED, members[0][0], t, [members[0][1], members[-1][1], len(members), *marks[3:]])
                elif not series:
                    tell(MATCHED, starts[0][0], t, marks)
            if m < stages[i].most:
                waits.append([True, i, m, starts, marks])
            if m >= stages[i].least and i + 1 < len(stages):
                waits.append([False, i, m, starts, marks])

        for o, t, fits in rows:
            before, waits = waits, []
            for wait in before:
                more, i, m, starts, marks = wait
                j = i if more else i + 1
                if within is not None and t - starts[-1][0] >= within:
                    ran_out(starts, i, m, more, marks)
                elif fits[j] == "1":
                    arrive(j, m + 1 if more else 1, starts, marks, t, o)
                elif not (stages[i].adjacent if more else stages[j].strict):
                    waits.append(wait)
            blank = [None] * (3 * len(stages))
            if not series and fits[0] == "1":
                arrive(0, 1, [[t, o]], blank, t, o)
            elif series and fits[0] == "1":
                run = [s for s in run if within is None or t - s[0] < within] + [[t, o]]
            elif series:
                if fits[1] == "1" and run:
                    arrive(1, 1, run, blank, t, o)
                run = []
        if within is not None:
            over = [w for w in waits if w[3][-1][0] + within <= now]
            for more, i, m, starts, marks in over:
                ran_out(starts, i, m, more, marks)
            waits = [w for w in waits if w[3][-1][0] + within > now]
            run = [s for s in run if s[0] + within > now]
        ends = [w[3][-1][0] + within for w in waits] + [s[0] + within for s in run[-1:]] if within is not None else []
        return [waits, run] if waits or run else None, out, min(ends, default=None)

    return step
