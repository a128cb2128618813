"""Job dependency graph: nodes, sources, closures and critical paths.

An edge ``(job, parent)`` means ``job`` runs after ``parent``. Every operator
works for all targets at once, as iterated DataFrame joins: the data stays on
the executors and the driver only learns whether a frontier is empty. Each
round's frontier is written with a reliable checkpoint, which cuts the lineage
and lets a lost executor's work be recovered from the shared checkpoint folder.
Tables that grow with the graph are joined by shuffles (``merge``), as Spark would
otherwise send many of them through the driver again in every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.session import checkpointed, stored

#: Steps of a walk after which the pairs found so far are stored together.
MERGED_ROUNDS = 8


def graph_edges(job_dependencies: DataFrame) -> DataFrame:
    """Distinct ``(job, parent)`` edges exactly as stored."""
    return job_dependencies.select("job", "parent").distinct()


def node_list(edges: DataFrame) -> DataFrame:
    """Every name that appears as a job or a parent."""
    return edges.select("job").union(edges.select(F.col("parent").alias("job"))).distinct()


def graph_nodes(edges: DataFrame) -> DataFrame:
    """Node set with the number of distinct parents and distinct children."""
    indeg = edges.groupBy("job").agg(F.count("*").alias("in_degree"))
    outdeg = edges.groupBy(F.col("parent").alias("job")).agg(F.count("*").alias("out_degree"))
    return (
        node_list(edges).join(indeg, "job", "left").join(outdeg, "job", "left")
        .select("job", F.coalesce("in_degree", F.lit(0)).alias("in_degree"),
                F.coalesce("out_degree", F.lit(0)).alias("out_degree"))
    )


def source_jobs(edges: DataFrame) -> DataFrame:
    """Names that never appear as a job: no parent at all. A job whose only
    edge is to itself is not a source."""
    return node_list(edges).join(edges.select("job"), "job", "left_anti")


def final_jobs(edges: DataFrame) -> DataFrame:
    """Names that are no job's parent: the ends of the flows."""
    return node_list(edges).join(edges.select(F.col("parent").alias("job")), "job", "left_anti")


def _frozen(df: DataFrame) -> DataFrame:
    return checkpointed(df)


def reach(seeds: DataFrame, links: DataFrame, root: str) -> DataFrame:
    """Everything reachable from ``seeds(root, job)`` along ``links(src, dst)``.

    Returns ``(root, job, depth)`` with the fewest steps from the root (0 for
    the root itself). The walk goes one step a round from all roots at once, and
    only from pairs it had not found before, so cycles end it and no pairs of
    other starts are built. Each round's new pairs are written once."""
    links = stored(links.select("src", "dst").distinct()).hint("merge")
    frontier = stored(seeds.select(root, "job").distinct().withColumn("depth", F.lit(0)))
    found, depth = frontier, 0
    while not frontier.isEmpty():
        depth += 1
        reached = frontier.join(links, frontier["job"] == links["src"]).select(root, F.col("dst").alias("job")).distinct()
        frontier = stored(reached.join(found.select(root, "job").hint("merge"), [root, "job"], "left_anti").withColumn("depth", F.lit(depth)))
        found = found.unionByName(frontier)
        if depth % MERGED_ROUNDS == 0:
            found = stored(found)
    return found


def upstream_closure(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """``(target, job, depth)``: each target and all its ancestors, with the
    fewest edges from the job to the target."""
    seeds = targets.select(F.col("job").alias("target"), "job")
    links = edges.select(F.col("job").alias("src"), F.col("parent").alias("dst"))
    return reach(seeds, links, "target")


def downstream_closure(edges: DataFrame, starts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(start, job, depth)`` for each start and all its descendants, and the
    edges ``(start, job, parent)`` of the subgraph each closure induces."""
    seeds = starts.select(F.col("job").alias("start"), "job")
    links = edges.select(F.col("parent").alias("src"), F.col("job").alias("dst"))
    closure = reach(seeds, links, "start")
    members = closure.select("start", "job")
    sub = (
        members.withColumnRenamed("job", "parent")
        .join(edges, "parent")
        .join(members, ["start", "job"], "left_semi")
        .select("start", "job", "parent")
    )
    return closure, sub


def parent_lists(edges: DataFrame) -> DataFrame:
    """Each job's distinct parents, sorted ascending."""
    return edges.groupBy("job").agg(F.sort_array(F.collect_set("parent")).alias("parents"))


def adjacency_map(closure: DataFrame, edges: DataFrame, root: str = "target") -> DataFrame:
    """``(root, job, parents)`` for every job of each closure; jobs without
    parents get an empty list."""
    return (
        closure.select(root, "job").join(parent_lists(edges), "job", "left")
        .select(root, "job", F.coalesce("parents", F.array().cast("array<string>")).alias("parents"))
    )


def reaching_sources(closure: DataFrame, sources: DataFrame) -> DataFrame:
    """``(target, source)``: parentless jobs in each target's upstream closure."""
    return closure.join(sources, "job", "left_semi").select("target", F.col("job").alias("source"))


def longest_paths(edges: DataFrame, weights: DataFrame, by: str = "duration") -> DataFrame:
    """Best source-to-node path for every node whose ancestry has no cycle.

    ``by="duration"``: the largest sum of node weights, both ends included;
    ``by="hops"``: the most edges, then the largest sum. Remaining ties go to
    the smallest path compared element by element.

    Kahn's order, all nodes at once: a node is settled when all its parents
    are, and its best path extends the best of its parents' paths (appending a
    node keeps the order between candidate paths, so the choice is exact).
    Nodes on or below a cycle are never settled and are absent from the result.
    Returns ``(job, path, total, hops)``."""
    if by not in ("duration", "hops"):
        raise ValueError("by must be 'duration' or 'hops'")
    # Inputs of the loop are materialised once, so no round re-derives them
    # (weights may come from parsing every export file).
    edges = _frozen(edges.select("job", "parent"))
    w = _frozen(node_list(edges).join(weights.select("job", "weight").hint("merge"), "job", "left").select(
        "job", F.coalesce("weight", F.lit(0.0)).alias("weight")))
    indeg = _frozen(edges.groupBy("job").agg(F.count("*").alias("indeg")))

    def best_key(total, hops, path):
        if by == "duration":
            return F.struct((-total).alias("k1"), F.lit(0).alias("k2"), path.alias("path"),
                            total.alias("total"), hops.alias("hops"))
        return F.struct((-hops).alias("k1"), (-total).alias("k2"), path.alias("path"),
                        total.alias("total"), hops.alias("hops"))

    settled = _frozen(
        w.join(indeg.hint("merge"), "job", "left_anti")
        .select("job", F.array("job").alias("path"), F.col("weight").alias("total"),
                F.lit(0).alias("hops"))
    )
    pieces = [settled]
    frontier = settled
    pending = None
    # a child's weight and number of parents come along with its edges
    children = _frozen(edges.join(w.hint("merge"), "job").join(indeg.hint("merge"), "job").withColumnRenamed("job", "child")).hint("merge")
    while True:
        cand = (
            frontier.join(children, frontier["job"] == children["parent"])
            .select(
                "child", "indeg",
                F.lit(1).cast("bigint").alias("got"),
                best_key(F.col("total") + F.col("weight"), F.col("hops") + 1,
                         F.concat(F.col("path"), F.array("child"))).alias("best"),
            )
        )
        # One aggregation per round merges new candidates with pending state.
        merged = cand if pending is None else pending.unionByName(cand)
        merged = _frozen(
            merged.groupBy("child", "indeg").agg(F.sum("got").alias("got"), F.min("best").alias("best"))
        )
        frontier = merged.where(F.col("got") == F.col("indeg")).select(
            F.col("child").alias("job"), F.col("best.path").alias("path"),
            (F.col("best.total") + F.lit(0.0)).alias("total"), F.col("best.hops").alias("hops"))
        pending = merged.where(F.col("got") < F.col("indeg")).select("child", "indeg", "got", "best")
        if frontier.isEmpty():
            break
        pieces.append(frontier)
    out = pieces[0]
    for p in pieces[1:]:
        out = out.unionByName(p)
    return out.withColumn("hops", F.col("hops").cast("int"))


def critical_path(edges: DataFrame, weights: DataFrame, targets: DataFrame,
                  by: str = "duration") -> DataFrame:
    """``(target, path, total, hops, cyclic)`` for each target. A target with a
    cycle in its upstream closure gets ``cyclic`` true and no path."""
    best = longest_paths(edges, weights, by)
    return (
        targets.select(F.col("job").alias("target"))
        .join(best.withColumnRenamed("job", "target").hint("merge"), "target", "left")
        .select("target", "path", "total", "hops", F.col("path").isNull().alias("cyclic"))
    )


def delay_attribution(paths: DataFrame, delays: DataFrame) -> DataFrame:
    """Jobs of each critical path ranked by delay (descending, ties by place on
    the path): ``target, rank, pos, job, latest, baseline, delay``."""
    on_path = paths.where(~F.col("cyclic")).select(
        "target", F.posexplode("path").alias("pos", "job"))
    w = Window.partitionBy("target").orderBy(F.col("delay").desc(), F.col("pos").asc())
    return (
        on_path.join(delays, "job", "left")
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .select("target", "rank", F.col("pos").cast("int").alias("pos"), "job", "latest", "baseline", "delay")
    )


def _trimmed(edges: DataFrame) -> DataFrame:
    """Edges left once all jobs without a parent or without a child are gone, repeatedly.

    What only leads into or out of cycles goes, from both ends at once, so an acyclic
    graph is used up after half as many rounds as its longest path has jobs."""
    edges, left = stored(edges), None
    while (now := edges.count()) != left and now:
        left = now
        edges = stored(
            edges.join(edges.select(F.col("job").alias("parent")).distinct(), "parent", "left_semi")
            .join(edges.select(F.col("parent").alias("job")).distinct(), "job", "left_semi").select("job", "parent"))
    return edges


def cycle_groups(edges: DataFrame) -> DataFrame:
    """``(job, cycle)``: jobs that can reach each other, named by the smallest of them.

    On the edges that trimming leaves, every job takes the smallest name that can reach
    it. The jobs that in turn reach the job of that name, without leaving those marked
    alike, are its group. They are taken out, and the rest is searched again. A job that
    only names itself is a group of one."""
    looped = edges.where("job = parent").select("job").distinct()
    core = _trimmed(edges.where("job != parent").distinct())
    found = None
    while not core.isEmpty():
        marks = stored(node_list(core).withColumn("mark", F.col("job")))
        changed = marks
        while not changed.isEmpty():
            offered = changed.withColumnRenamed("job", "parent").join(core, "parent").groupBy("job").agg(F.min("mark").alias("offer"))
            marks = stored(marks.join(offered, "job", "left").select(
                "job", F.least("mark", "offer").alias("mark"), F.coalesce(F.col("offer") < F.col("mark"), F.lit(False)).alias("moved")))
            changed, marks = marks.where("moved").drop("moved"), marks.drop("moved")
        of_job = marks.select("job", F.col("mark").alias("job_mark"))
        of_parent = marks.select(F.col("job").alias("parent"), F.col("mark").alias("parent_mark"))
        inside = core.join(of_job, "job").join(of_parent, "parent").where("job_mark = parent_mark")
        links = inside.select(F.col("job").alias("src"), F.col("parent").alias("dst"))
        group = stored(reach(marks.where("job = mark").select(F.col("job").alias("cycle"), "job"), links, "cycle").select("job", "cycle"))
        found = group if found is None else found.union(group)
        gone = group.select("job")
        core = _trimmed(core.join(gone, "job", "left_anti").join(gone.withColumnRenamed("job", "parent"), "parent", "left_anti").select("job", "parent"))
    if found is None:
        return looped.withColumn("cycle", F.col("job"))
    # a root that nothing leads back to is no cycle
    groups = stored(found.join(found.groupBy("cycle").count().where("count > 1").select("cycle"), "cycle", "left_semi").select("job", "cycle"))
    return groups.union(looped.join(groups, "job", "left_anti").withColumn("cycle", F.col("job")))


def dependency_cycles(edges: DataFrame) -> DataFrame:
    """Edges that lie on a cycle: ``job, parent, cycle, jobs, blocked_targets``.

    ``cycle`` is the smallest job of the group that can reach each other, ``jobs`` their
    number, and ``blocked_targets`` how many final jobs come after them and so have no
    critical path."""
    edges = stored(edges)
    groups = stored(cycle_groups(edges))
    links = edges.select(F.col("parent").alias("src"), F.col("job").alias("dst"))
    # one member reaches whatever its group reaches
    after = reach(groups.where("job = cycle").select("cycle", "job"), links, "cycle")
    blocked = after.join(final_jobs(edges), "job", "left_semi").groupBy("cycle").agg(F.count("*").alias("blocked_targets"))
    sizes = groups.groupBy("cycle").agg(F.count("*").alias("jobs"))
    return (
        edges.join(groups, "job").join(groups.select(F.col("job").alias("parent"), F.col("cycle").alias("_other")), "parent")
        .where("cycle = _other").join(sizes, "cycle").join(blocked, "cycle", "left")
        .select("job", "parent", "cycle", "jobs", F.coalesce("blocked_targets", F.lit(0)).alias("blocked_targets"))
    )


def longest_tails(closure: DataFrame, edges: DataFrame, weights: DataFrame) -> DataFrame:
    """``(target, job, tail)``: the largest total of weights from each job of an acyclic
    closure down to its target, both included.

    All targets at once: a job is settled when all its children in the closure are."""
    members = closure.select("target", "job")
    links = stored(
        members.join(edges.hint("merge"), "job").join(weights.select(F.col("job").alias("parent"), "weight").hint("merge"), "parent")
        .withColumn("children", F.count("*").over(Window.partitionBy("target", "parent")))
        .select("target", "job", "parent", "weight", "children")).hint("merge")
    frontier = stored(
        members.where("target = job").join(weights.select("job", "weight").hint("merge"), "job").select("target", "job", F.col("weight").alias("tail")))
    settled, pending = [frontier], None
    while not frontier.isEmpty():
        reached = frontier.join(links, ["target", "job"]).select(
            "target", F.col("parent").alias("job"), (F.col("tail") + F.col("weight")).alias("tail"), "children", F.lit(1).cast("bigint").alias("done"))
        merged = reached if pending is None else pending.unionByName(reached)
        merged = stored(
            merged.groupBy("target", "job", "children").agg(F.max("tail").alias("tail"), F.sum("done").alias("done")))
        frontier = merged.where("done = children").select("target", "job", "tail")
        pending = merged.where("done < children").select("target", "job", "tail", "children", "done")
        settled.append(frontier)
    every = settled[0]
    for some in settled[1:]:
        every = every.unionByName(some)
    return every


def job_slack(edges: DataFrame, weights: DataFrame, targets: DataFrame) -> DataFrame:
    """``(target, job, through, slack)``: the heaviest path to each target that leads through
    each of its upstream jobs, and how far it stays below the critical path.

    The heaviest way from a source to a job is the same for all targets; the way from
    the job on is found per target. Targets behind a cycle give no rows."""
    edges, weights = stored(edges), stored(weights.select("job", "weight"))
    heads = stored(longest_paths(edges, weights).select("job", F.col("total").alias("head")))
    closure = stored(upstream_closure(edges, targets.join(heads.hint("merge"), "job", "left_semi")))
    tails = longest_tails(closure, edges, weights)
    totals = heads.select(F.col("job").alias("target"), F.col("head").alias("total"))
    through = F.col("head") + F.col("tail") - F.col("weight")
    return tails.join(heads.hint("merge"), "job").join(weights.hint("merge"), "job").join(totals.hint("merge"), "target").select(
        "target", "job", through.alias("through"), F.greatest(F.round(F.col("total") - through, 6), F.lit(0.0)).alias("slack"))
