"""As-of state of entities over days, without a range join.

A naive daily snapshot joins every (entity, day) to every visible change and
keeps the latest: the join fans out to days x changes per entity.  Here each
change is instead mapped to the first day at whose 00:00 it is visible, the
log is pre-aggregated to one row per (entity, day) with a change, and one
window per entity carries the latest change forward.  Each resulting row is a
validity interval; days are produced last, only where needed.

Rows per entity after the pre-aggregation are bounded by the number of days,
so an entity holding a third of the log (an automation target) costs no more
in the window than any other entity, and map-side partial aggregation shrinks
it before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlake.functions import ceil_day


def _lit_date(d: dt.date | str | Column) -> Column:
    if isinstance(d, Column):
        return d
    return F.lit(d).cast("date") if isinstance(d, str) else F.lit(d)


def _timed(changes: DataFrame, attrs: Sequence[str]) -> DataFrame:
    """(id, at, one struct per attribute): every change to one of ``attrs`` with its time.

    Structs are (journal_id, value, changed_on) and NULL for the attributes a
    change doesn't touch.  Of all visible changes the one with the highest
    journal id counts, within a journal the greatest value (NULL lowest): the
    greatest struct wins wherever rows meet.
    """
    return changes.filter(F.col("attr").isin(list(attrs))).select(
        "id", F.col("created_on").alias("at"),
        *[F.when(F.col("attr") == a, F.struct(F.col("journal_id").cast("long").alias("journal_id"),
                                              F.col("value").cast("string").alias("value"),
                                              F.col("created_on").alias("changed_on"))).alias(a) for a in attrs])


def day_changes(changes: DataFrame, attrs: Sequence[str]) -> DataFrame:
    """(id, day, one struct per attribute): every change with the first day at whose 00:00 it is visible."""
    return _timed(changes, attrs).select("id", ceil_day("at").alias("day"), *attrs)


def states_at_events(base: DataFrame, changes: DataFrame, attrs: Sequence[str], events: DataFrame) -> DataFrame:
    """``events`` with the attributes as they were for their entity at the time of each.

    ``events`` has ``id`` and ``at``; a change at the same instant counts.
    Events of entities that aren't in ``base`` are dropped; times before an
    entity's creation follow the same rule as others.

    The state at an event is that of its day's 00:00, or a later change of the
    same day.  So no window holds more than one entity's day, and an entity
    with a large share of all rows is spread over its days.
    """
    columns = [c for c in events.columns if c not in ("id", "at")]
    nothing = [F.lit(None).cast("struct<journal_id:bigint,value:string,changed_on:timestamp_ntz>").alias(a) for a in attrs]
    asked = events.select("id", F.to_date("at").alias("day")).distinct()
    days = Window.partitionBy("id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    mornings = (day_changes(changes, attrs).unionByName(asked.select("id", "day", *nothing))
                .groupBy("id", "day").agg(*[F.max(a).alias(a) for a in attrs])
                .select("id", "day", *[F.max(a).over(days).alias(f"_morning_{a}") for a in attrs])
                .join(base.select("id", *[F.col(a).cast("string").alias(f"_init_{a}") for a in attrs]), "id"))
    event = F.struct(F.lit(True).alias("asks"), *columns)
    mixed = events.select("id", "at", event.alias("_event"), *nothing).unionByName(_timed(changes, attrs), allowMissingColumns=True)
    so_far = Window.partitionBy("id", F.to_date("at")).orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = (mixed.select("id", "at", "_event", *[F.max(a).over(so_far).alias(a) for a in attrs])
             .filter(F.col("_event").isNotNull()).withColumn("day", F.to_date("at")).join(mornings, ["id", "day"]))
    chosen = {a: F.greatest(F.col(a), F.col(f"_morning_{a}")) for a in attrs}
    return found.select("id", "at", *[F.col("_event")[c].alias(c) for c in columns],
                        *[F.when(c.isNull(), F.col(f"_init_{a}")).otherwise(c["value"]).alias(a) for a, c in chosen.items()])


def fold_states(day_rows: DataFrame, attrs: Sequence[str]) -> DataFrame:
    """(id, day, until, one struct per attribute): the changes in force from ``day`` to ``until`` (NULL: for good).

    ``day_rows`` may mix rows of ``day_changes`` and of an earlier result, in
    any order and repeated: a change that was held back, or that arrives late,
    ends up where it belongs.
    """
    entity = Window.partitionBy("id").orderBy("day")
    per_day = day_rows.groupBy("id", "day").agg(*[F.max(a).alias(a) for a in attrs])
    running = per_day.select("id", "day", *[F.max(a).over(entity.rowsBetween(Window.unboundedPreceding, 0)).alias(a) for a in attrs])
    now, before = F.struct(*attrs), F.lag(F.struct(*attrs)).over(entity)
    changed = running.withColumn("_new", ~now.eqNullSafe(before)).filter("_new").drop("_new")
    return changed.select("id", "day", F.date_sub(F.lead("day").over(entity), 1).alias("until"), *attrs)


def state_intervals(base: DataFrame, changes: DataFrame, attrs: Sequence[str],
                    first_day: dt.date | str, last_day: dt.date | str,
                    run_wide: bool = False, run_days: int | None = None) -> DataFrame:
    """Validity intervals of each entity's state at the start of each day.

    ``base``: (id, created_on, one column per attribute with its initial value).
    ``changes``: (id, attr, journal_id, value, created_on) -- one row per change;
    ``value`` may be NULL (a cleared field) and then counts as a value.

    A day d shows an entity created at or before d 00:00.  Each attribute takes
    the visible change (created_on at or before d 00:00) with the highest
    journal id, within a journal the greatest value (NULL lowest); without one,
    the initial value.

    ``run_wide`` reproduces the legacy semantics instead: once any change to
    the attribute is visible at d, the value is that of the run-wide latest
    change (visible at ``last_day``), and a NULL value shows the initial one.
    With ``run_days``, successive runs of so many days are worked out together,
    each with its own last day.

    Returns (id, valid_from, valid_to, created_on, and per attribute the value
    and ``<attr>_changed_on``, the created_on of the change in force or the
    entity's own created_on).
    """
    return intervals_of(base, day_changes(changes, attrs), attrs, first_day, last_day, run_wide, run_days)


def intervals_of(base: DataFrame, day_rows: DataFrame, attrs: Sequence[str], first_day: dt.date | str,
                 last_day: dt.date | str, run_wide: bool = False, run_days: int | None = None) -> DataFrame:
    """``state_intervals`` from rows of ``day_changes`` or ``fold_states``.

    Of the latter, the rows in force between the two days are enough.
    """
    start, stop = _lit_date(first_day), _lit_date(last_day)
    init_cols = [F.col(a).cast("string").alias(f"_init_{a}") for a in attrs]
    struct_null = [F.lit(None).cast("struct<journal_id:bigint,value:string,changed_on:timestamp_ntz>")
                   .alias(f"_chg_{a}") for a in attrs]
    base_rows = (base
                 .select(F.col("id"), F.greatest(ceil_day("created_on"), start).alias("eff"),
                         F.col("created_on"), *init_cols, *struct_null)
                 .filter(F.col("eff") <= stop))
    change_rows = (day_rows
                   .withColumn("eff", F.greatest("day", start))
                   .filter(F.col("eff") <= stop)
                   .select(F.col("id"), F.col("eff"),
                           F.lit(None).cast("timestamp_ntz").alias("created_on"),
                           *[F.lit(None).cast("string").alias(f"_init_{a}") for a in attrs],
                           *[F.col(a).alias(f"_chg_{a}") for a in attrs]))
    run = F.lit(0) if run_days is None else F.floor(F.datediff("eff", start) / run_days).cast("int")
    if run_days is not None:
        # A run's last change shows from its first day on, so an interval begins there too.
        change_rows = change_rows.unionByName(change_rows.select("id", F.date_add(start, run * run_days).alias("eff"), "created_on", *[
            f"_init_{a}" for a in attrs], *struct_null))
    per_day = (base_rows.unionByName(change_rows)
               .groupBy("id", "eff")
               .agg(F.max("created_on").alias("created_on"),
                    *[F.max(f"_init_{a}").alias(f"_init_{a}") for a in attrs],
                    *[F.max(f"_chg_{a}").alias(f"_chg_{a}") for a in attrs]))

    entity = Window.partitionBy("id")
    ordered = entity.orderBy("eff")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols = [
        F.col("id"), F.col("eff"),
        F.max("created_on").over(entity).alias("created_on"),
        F.min(F.when(F.col("created_on").isNotNull(), F.col("eff"))).over(entity).alias("_first"),
        F.lead("eff").over(ordered).alias("_next"),
    ]
    for a in attrs:
        cols.append(F.max(f"_init_{a}").over(entity).alias(f"_init_{a}"))
        cols.append(F.max(f"_chg_{a}").over(running).alias(f"_run_{a}"))
    w = per_day.select(cols).filter(F.col("_first").isNotNull() & (F.col("eff") >= F.col("_first")))
    if run_wide:
        of_run = Window.partitionBy("id", "_run")
        w = w.withColumn("_run", run).select("*", *[F.max(f"_run_{a}").over(of_run).alias(f"_all_{a}") for a in attrs])

    out = [F.col("id"), F.col("eff").alias("valid_from"),
           F.coalesce(F.date_sub(F.col("_next"), 1), stop).alias("valid_to"), F.col("created_on")]
    for a in attrs:
        run, init = F.col(f"_run_{a}"), F.col(f"_init_{a}")
        if run_wide:
            chosen = F.col(f"_all_{a}")
            value = F.when(run.isNull(), init).otherwise(F.coalesce(chosen["value"], init))
            changed = F.when(run.isNull(), F.col("created_on")).otherwise(chosen["changed_on"])
        else:
            value = F.when(run.isNull(), init).otherwise(run["value"])
            changed = F.when(run.isNull(), F.col("created_on")).otherwise(run["changed_on"])
        out += [value.alias(a), changed.alias(f"{a}_changed_on")]
    return w.select(out)


def expand_days(intervals: DataFrame) -> DataFrame:
    """One row per day of each interval (``valid_from`` .. ``valid_to``), as ``date``."""
    rest = [c for c in intervals.columns if c not in ("valid_from", "valid_to")]
    return (intervals
            .filter(F.col("valid_from") <= F.col("valid_to"))
            .select(*rest[:1], F.explode(F.sequence("valid_from", "valid_to")).alias("date"), *rest[1:]))


def daily_counts(intervals: DataFrame, keys: Sequence[str], count_name: str) -> DataFrame:
    """Count intervals covering each day per group, without expanding entities to days.

    Each interval adds +1 on its first day and -1 after its last; a running sum
    per group over the change points gives the count, which is then spread over
    the days until the next change point.  Work grows with the number of
    intervals and (group, day) outputs, not with entities x days.
    """
    keys = list(keys)
    live = intervals.filter(F.col("valid_from") <= F.col("valid_to"))
    deltas = (live.select(*keys, F.col("valid_from").alias("day"), F.lit(1).alias("d"))
              .unionByName(live.select(*keys, F.date_add("valid_to", 1).alias("day"), F.lit(-1).alias("d")))
              .groupBy(*keys, "day").agg(F.sum("d").alias("d")))
    w = Window.partitionBy(*keys).orderBy("day")
    points = deltas.select(*keys, "day",
                           F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("n"),
                           F.lead("day").over(w).alias("_next"))
    return (points.filter((F.col("n") > 0) & F.col("_next").isNotNull())
            .select(F.explode(F.sequence("day", F.date_sub("_next", 1))).alias("date"), *keys,
                    F.col("n").cast("long").alias(count_name)))


def state_at(base: DataFrame, changes: DataFrame, attrs: Sequence[str], instant: Column) -> DataFrame:
    """State of each entity at one instant: the visible change with the highest
    journal id (greatest value within a journal), else the initial value.

    Returns base's id and created_on, each attribute and ``<attr>_changed_on``,
    for entities created at or before the instant.
    """
    chosen = (changes.filter(F.col("attr").isin(list(attrs)) & (F.col("created_on") <= instant))
              .groupBy(F.col("id"))
              .agg(*[F.max(F.when(F.col("attr") == a,
                                  F.struct(F.col("journal_id").cast("long").alias("journal_id"),
                                           F.col("value").cast("string").alias("value"),
                                           F.col("created_on").alias("changed_on"))))
                     .alias(f"_chg_{a}") for a in attrs]))
    b = base.filter(F.col("created_on") <= instant)
    joined = b.join(chosen, "id", "left")
    out = [F.col("id"), F.col("created_on")]
    for a in attrs:
        c = F.col(f"_chg_{a}")
        out += [F.when(c.isNull(), F.col(a).cast("string")).otherwise(c["value"]).alias(a),
                F.when(c.isNull(), F.col("created_on")).otherwise(c["changed_on"]).alias(f"{a}_changed_on")]
    return joined.select(out)
