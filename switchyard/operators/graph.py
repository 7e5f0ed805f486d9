"""Connected components of an undirected graph held as an edge DataFrame.

Uses the alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014): each round is a
few aggregations and joins by vertex, and the number of rounds grows with the
logarithm of the graph size, not its diameter, so long call chains converge
fast.  Vertex ids may be any orderable type; the component id is the
smallest vertex of the component.  Each round's edge set is written as
Parquet under the cluster's checkpoint folder and read back, so lineage
stays short, a lost executor only repeats the current round, and each round
is computed once.
"""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from switchyard.session import new_run_dir

log = logging.getLogger(__name__)

# A task sorts and aggregates about this many edges.
EDGES_PER_TASK = 250_000
# The edges of a vertex with more than this many stay where they are when they meet its row.
HUB = 100_000


def _directed(edges: DataFrame) -> DataFrame:
    """Both directions of each undirected edge ``(a, b)`` as ``(u, v)``."""
    return (edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
            .unionByName(edges.select(F.col("b").alias("u"), F.col("a").alias("v"))))


def _meet(edges: DataFrame, centres: DataFrame, key: str) -> DataFrame:
    """``edges`` joined to ``centres``, which has a row for each ``key`` and its number of edges ``_n``.

    The smallest vertex of a large component soon has most of the edges.  The
    few rows of such vertices are broadcast, so no task gets all their edges.
    """
    hubs = F.broadcast(centres.filter(F.col("_n") > HUB).drop("_n"))
    others = edges.join(hubs.select(key), key, "left_anti").join(centres.filter(F.col("_n") <= HUB).drop("_n"), key)
    return edges.join(hubs, key).unionByName(others)


def connected_components(edges: DataFrame, vertices: DataFrame | None = None,
                         src: str = "src", dst: str = "dst", vertex: str = "vertex",
                         max_rounds: int = 200) -> DataFrame:
    """``(vertex, component)`` for every vertex.

    ``edges`` holds ``src``/``dst`` pairs; NULL ends and self-loops add no edge.
    ``vertices`` (a one-column frame named ``vertex``) lists vertices that may
    have no edge; when omitted, the edge ends are the vertices.  Direction and
    repetition of edges do not matter.

    Vertices are first numbered in ascending order (a range-partitioned sort
    and ``monotonically_increasing_id``, which grows with the sort order), so
    the rounds aggregate 64-bit ids instead of text; the smallest id of a
    component is its smallest vertex.

    The rounds run in a session of their own, whose shuffles have a partition for
    every ``EDGES_PER_TASK`` edges, so the memory of a task does not grow with the graph.
    """
    caller = edges.sparkSession
    work = new_run_dir(caller, "connected_components")
    spark = caller.newSession()

    def materialise(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    def discard(name: str) -> None:
        # An earlier round's edges, written by this call and no longer read.
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{work}/{name}")
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    pairs = edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
    if vertices is None:
        vertices = (pairs.select(F.col("a").alias(vertex))
                    .unionByName(pairs.select(F.col("b").alias(vertex))))
    ends = materialise(pairs.filter(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b"))), "edges")
    vertices = materialise(vertices.select(vertex).filter(F.col(vertex).isNotNull()).distinct(), "vertices")
    tasks = max(ends.count(), vertices.count()) // EDGES_PER_TASK + 1
    spark.conf.set("spark.sql.shuffle.partitions", max(tasks, int(caller.conf.get("spark.sql.shuffle.partitions"))))
    # Ids compress well: partitions joined up to the usual size would hold many millions of edges.
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4m")
    names = (vertices.unionByName(ends.select(F.col("a").alias(vertex))).distinct()
             .orderBy(vertex).withColumn("_id", F.monotonically_increasing_id()))
    names = materialise(names, "vertex_ids")
    a_ids = names.select(F.col(vertex).alias("a"), F.col("_id").alias("a_id"))
    b_ids = names.select(F.col(vertex).alias("b"), F.col("_id").alias("b_id"))
    # Normalised undirected edges over ids: a > b, no loops, no repeats.
    current = (ends.join(a_ids, "a").join(b_ids, "b")
               .select(F.greatest("a_id", "b_id").alias("a"), F.least("a_id", "b_id").alias("b"))
               .distinct())
    current = materialise(current, "round_0")
    # A round never empties a non-empty edge set, so one check suffices.
    rounds = range(1, max_rounds + 1) if not current.isEmpty() else range(0)

    for round_number in rounds:
        started = time.perf_counter()
        directed = _directed(current)
        stats = (directed.groupBy("u")
                 .agg(F.min("v").alias("mn"),
                      F.count_if(F.col("v") < F.col("u")).alias("n_smaller"),
                      F.count_if(F.col("v") > F.col("u")).alias("n_larger")))
        # The edges have converged when they form stars around each
        # component's minimum: every vertex is a centre (only larger
        # neighbours) or a leaf (exactly one smaller neighbour, no larger
        # one).  Stars are a fixed point of both steps, so the check is
        # counted by the round's own job instead of a separate pass.
        unfinished = (F.col("n_smaller") > 1) | ((F.col("n_smaller") >= 1) & (F.col("n_larger") >= 1))
        observation = Observation(f"components_round_{round_number}")
        stats = materialise(stats.observe(observation, F.count_if(unfinished).alias("unfinished")), f"stats_{round_number}")
        # Large star: every larger neighbour v of u links to u's smallest
        # closed neighbour.  (Repeated pairs are harmless: the small star
        # takes minima and ends with a distinct.)
        smallest = stats.select("u", F.least("u", "mn").alias("m"), F.col("n_larger").alias("_n"))
        large = materialise(_meet(directed.filter(F.col("v") > F.col("u")), smallest, "u")
                            .select(F.col("v").alias("a"), F.col("m").alias("b")), f"large_{round_number}")
        # Small star: a vertex and its smaller neighbours all link to the
        # smallest of them.
        centre = large.groupBy("a").agg(F.min("b").alias("m"), F.count(F.lit(1)).alias("_n"))
        small = (_meet(large, centre, "a").select(F.col("b").alias("a"), "m")
                 .unionByName(centre.select("a", "m"))
                 .filter(F.col("a") != F.col("m"))
                 .select("a", F.col("m").alias("b"))
                 .distinct())
        current = materialise(small, f"round_{round_number}")
        for name in (f"round_{round_number - 1}", f"stats_{round_number}", f"large_{round_number}"):
            discard(name)
        log.info("connected components: round %d took %.1f s", round_number,
                 time.perf_counter() - started)
        if observation.get["unfinished"] == 0:
            break
    else:
        if rounds:
            raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")

    labelled = materialise(names.join(current.select(F.col("a").alias("_id"), F.col("b").alias("_root")), "_id", "left")
                           .select(vertex, F.coalesce("_root", "_id").alias("_root")), "roots")
    sizes = labelled.groupBy("_root").agg(F.count(F.lit(1)).alias("_n"))
    roots = sizes.join(names.select(F.col("_id").alias("_root"), F.col(vertex).alias("component")), "_root")
    materialise(_meet(labelled, roots, "_root").select(vertex, "component"), "components")
    return caller.read.parquet(f"{work}/components")


def with_component_size(components: DataFrame, component: str = "component",
                        size: str = "size") -> DataFrame:
    """Add the number of vertices sharing each row's component.

    Sizes are aggregated (map-side combined) and joined back, those of giant
    components by a broadcast, so none of these ends up in a single task.
    """
    sizes = components.groupBy(component).agg(F.count(F.lit(1)).alias(size))
    return _meet(components, sizes.withColumn("_n", F.col(size)), component)
