"""Runs as the scheduler records them: who made others queue, and what a finish time was made of."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.dates import night_of, seconds_between
from runlens.operators.graph import final_jobs, node_list
from runlens.operators.runs import BASELINE_RUNS
from runlens.session import stored


def _micros(time: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), time)


def latest_time(runs: DataFrame):
    """The latest time anywhere in the run records."""
    return runs.agg(F.max(F.greatest("eligible_time", "start_time", "end_time"))).first()[0]


def queue_blockers(runs: DataFrame) -> DataFrame:
    """Jobs of every machine by how long other runs queued there while they ran.

    Up to any time t, rows have queued for ``t * open - begun`` on a machine, where
    ``open`` counts the rows queueing and ``begun`` adds up their begins less the ends
    of those that are through. So a run has blocked what this sum grows by from its
    start to its end, and no run is compared with another. Both parts are summed per day
    first, so that a machine that runs everything is spread over its days."""
    now = F.lit(latest_time(runs)).cast("timestamp_ntz")
    micros = "decimal(19,0)"
    placed = runs.where("machine is not null and start_time is not null").select(
        "machine", "job", _micros(F.col("eligible_time")).alias("queued"), _micros(F.col("start_time")).alias("begin"),
        _micros(F.coalesce("end_time", now)).alias("end"))
    zero = F.lit(0).cast("bigint")
    queues = placed.where("queued < begin").select("machine", F.explode(F.array(
        F.struct(F.col("queued").alias("at"), F.lit(1).cast("bigint").alias("open")),
        F.struct(F.col("begin").alias("at"), F.lit(-1).cast("bigint").alias("open")))).alias("e")).select(
        "machine", F.lit(None).cast("string").alias("job"), "e.at", "e.open", zero.alias("sign"))
    ran = placed.where("end >= begin")
    borders = ran.select("machine", "job", F.explode(F.array(
        F.struct(F.col("begin").alias("at"), F.lit(-1).cast("bigint").alias("sign")),
        F.struct(F.col("end").alias("at"), F.lit(1).cast("bigint").alias("sign")))).alias("e")).select(
        "machine", "job", "e.at", zero.alias("open"), "e.sign")
    events = queues.union(borders).withColumn("begun", F.col("at").cast(micros) * F.col("open")).withColumn(
        "day", F.floor(F.col("at") / 86_400_000_000))
    days = Window.partitionBy("machine").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = events.groupBy("machine", "day").agg(F.sum("open").alias("open"), F.sum("begun").alias("begun")).select(
        "machine", "day", F.coalesce(F.sum("open").over(days), zero).alias("open_before"),
        F.coalesce(F.sum("begun").over(days), F.lit(0)).alias("begun_before"))
    within = Window.partitionBy("machine", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    queued = events.select("*", F.sum("open").over(within).alias("open_now"), F.sum("begun").over(within).alias("begun_now")).where(
        "sign != 0").join(before, ["machine", "day"])
    waited = F.col("at").cast(micros) * (F.col("open_before") + F.col("open_now")).cast("decimal(12,0)") - (F.col("begun_before") + F.col("begun_now"))
    blocked = queued.groupBy("machine", "job").agg(F.sum(F.col("sign").cast("decimal(1,0)") * waited).alias("blocked"))
    own = ran.groupBy("machine", "job").agg(F.count("*").alias("runs"), F.sum(F.col("end") - F.col("begin")).alias("ran"))
    ranked = Window.partitionBy("machine").orderBy(F.col("blocked_seconds").desc(), "job")
    return own.join(blocked, ["machine", "job"]).select(
        "machine", "job", "runs", F.round(F.col("ran") / 1e6, 6).alias("run_seconds"),
        F.round(F.col("blocked").cast("double") / 1e6, 6).alias("blocked_seconds"),
    ).withColumn("rank", F.row_number().over(ranked).cast("int"))


def finish_time_breakdown(runs: DataFrame, edges: DataFrame) -> DataFrame:
    """The chain of runs that set the finish time of each final job every night, from its begin.

    Before a run comes the one that ended last of its own job and its parents, by the time
    the run could start. ``condition_wait``, ``queue_wait`` and ``run_seconds`` of a chain
    add up to the time from its first condition to the end of the final job.

    The run before is found once for all runs; then all chains are followed together,
    one run a round."""
    usable = runs.where(F.col("end_time") >= F.col("start_time")).select(
        "run_id", "job", night_of("start_time").alias("night"), F.least(F.coalesce("eligible_time", "start_time"), "start_time").alias("eligible"),
        "start_time", "end_time")
    usable = stored(usable)
    awaited = edges.select("job", "parent").union(usable.select("job", F.col("job").alias("parent"))).distinct()
    earlier = usable.select(F.col("job").alias("parent"), "night", F.col("run_id").alias("before"), F.col("start_time").alias("begun"), F.col("end_time").alias("ended"))
    pairs = usable.join(awaited, "job").join(earlier, ["parent", "night"]).where((F.col("begun") < F.col("start_time")) & (F.col("ended") <= F.col("eligible")))
    before = stored(pairs.groupBy("run_id").agg(F.max(F.struct("ended", "begun", "before")).alias("last")).select("run_id", "last.before", "last.ended"))

    last = usable.join(final_jobs(edges), "job", "left_semi").groupBy("night", F.col("job").alias("target")).agg(
        F.max(F.struct("end_time", "start_time", "run_id"))["run_id"].alias("run_id"))
    frontier, chains, back = stored(last.withColumn("back", F.lit(0))), None, 0
    while not frontier.isEmpty():
        chains = frontier if chains is None else chains.union(frontier)
        back += 1
        frontier = stored(frontier.join(before, "run_id").select("night", "target", F.col("before").alias("run_id"), F.lit(back).alias("back")))
    chains = frontier if chains is None else chains
    from_first = Window.partitionBy("night", "target").orderBy(F.col("back").desc())
    return chains.join(usable.drop("night"), "run_id").join(before, "run_id", "left").select(
        "night", "target", (F.row_number().over(from_first) - 1).cast("int").alias("pos"), "run_id", "job",
        F.coalesce(seconds_between("ended", "eligible"), F.lit(0.0)).alias("condition_wait"),
        seconds_between("eligible", "start_time").alias("queue_wait"), seconds_between("start_time", "end_time").alias("run_seconds"))


def job_states(runs: DataFrame, jobs: DataFrame, now: Column, baseline_runs: int = BASELINE_RUNS) -> DataFrame:
    """``(job, state, known_end, usual)`` of every job tonight: ``ended``, ``running`` or ``pending``.

    ``usual`` is the mean duration of the newest ended runs in whole seconds. ``known_end``
    is when a run ended or should end, in microseconds; null while pending."""
    usable = runs.where("start_time is not null and (end_time is null or end_time >= start_time)")
    order = Window.partitionBy("job").orderBy(F.col("start_time").desc(), F.col("run_id").desc())
    usual = usable.where("end_time is not null").withColumn("_newest", F.row_number().over(order)).where(
        F.col("_newest") <= baseline_runs).groupBy("job").agg(F.floor(F.avg(seconds_between("start_time", "end_time"))).alias("usual"))
    newest = usable.groupBy("job").agg(F.max(F.struct("start_time", "run_id", "end_time")).alias("last"))
    tonight = night_of("last.start_time") == night_of(now)
    state = F.when(tonight & F.col("last.end_time").isNotNull(), "ended").when(tonight, "running").otherwise("pending")
    known = jobs.join(usual, "job", "left").join(newest, "job", "left").select(
        "job", state.alias("state"), F.coalesce("usual", F.lit(0)).alias("usual"), "last")
    due = F.greatest(_micros(now), _micros(F.col("last.start_time")) + F.col("usual") * 1_000_000)
    return known.select("job", "state", "usual", F.when(F.col("state") == "ended", _micros(F.col("last.end_time")))
                        .when(F.col("state") == "running", due).alias("known_end"))


def finish_forecast(runs: DataFrame, edges: DataFrame) -> DataFrame:
    """When each final job will end tonight, and which job holds it up.

    A pending job begins once all its parents have ended, and takes its usual time. The
    holder is found by going from a pending job to the parent expected last, until a job
    runs already or waits for none. Targets behind a cycle get nulls.

    One pass over the graph: a job is forecast when all its parents are."""
    now = F.lit(latest_time(runs)).cast("timestamp_ntz")
    edges = stored(edges.select("job", "parent").distinct())
    states = stored(job_states(runs, node_list(edges), now))
    parents = stored(edges.groupBy("job").agg(F.count("*").alias("parents")))

    def forecast(jobs: DataFrame) -> DataFrame:
        """``jobs`` has the latest end of the parents, and the one not ended that is expected last."""
        pending = F.col("state") == "pending"
        end = F.coalesce("known_end", F.greatest(_micros(now), F.col("latest")) + F.col("usual") * 1_000_000)
        holder = F.when(pending, F.coalesce("awaited.holder", "job")).when(F.col("state") == "running", F.col("job"))
        return jobs.select("job", "state", end.alias("end"), holder.alias("holder"))

    awaited = "struct<less:bigint,parent:string,holder:string>"
    frontier = stored(forecast(states.join(parents, "job", "left_anti").select(
        "*", F.lit(None).cast("bigint").alias("latest"), F.lit(None).cast(awaited).alias("awaited"))))
    done, waiting = frontier, None
    while not frontier.isEmpty():
        told = frontier.withColumnRenamed("job", "parent").join(edges, "parent").select(
            "job", F.col("end").alias("latest"), F.lit(1).cast("bigint").alias("heard"),
            F.when(F.col("state") != "ended", F.struct((-F.col("end")).alias("less"), "parent", "holder")).cast(awaited).alias("awaited"))
        told = told if waiting is None else waiting.unionByName(told)
        told = stored(told.groupBy("job").agg(F.max("latest").alias("latest"), F.sum("heard").alias("heard"), F.min("awaited").alias("awaited"))
                      .join(parents, "job"))
        frontier = stored(forecast(told.where("heard = parents").join(states, "job")))
        waiting = told.where("heard < parents").drop("parents")
        done = done.union(frontier)
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return final_jobs(edges).join(done, "job", "left").select(
        F.col("job").alias("target"), F.timestamp_add("MICROSECOND", F.col("end"), epoch).alias("expected_end"), "state",
        F.col("holder").alias("held_by"), F.col("state").isNull().alias("cyclic"))
