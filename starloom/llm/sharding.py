"""Documents dealt to shards on a consistent-hash ring with bounded loads.

Every shard has many virtual nodes on a ring of cells. A document hashes to a cell and belongs to
the next virtual node clockwise. A shard may hold its even part of all rows and no more, so counts
differ by one at most. What a full shard can't take continues clockwise to virtual nodes of shards
with room. All other documents stay at home, so a change of the shard count moves few of them.

Only the table of cells, whose size is fixed, is ever put in order as a whole. Documents are
ranked inside their cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import cut_lineage

CELL_BITS = 15
VIRTUAL_NODES = 64


def _ring(docs: DataFrame, shards: int, seed: int) -> DataFrame:
    """For each cell its home shard; the shard whose virtual nodes lie there, if any."""
    spark = docs.sparkSession
    cells = 1 << CELL_BITS
    nodes = (spark.range(shards * VIRTUAL_NODES)
             .select((F.col("id") % shards).cast("int").alias("node_shard"), F.floor(F.col("id") / shards).alias("copy"))
             .withColumn("cell", F.pmod(F.xxhash64(F.lit(seed), "node_shard", "copy"), F.lit(cells)))
             .groupBy("cell").agg(F.min("node_shard").alias("node_shard")))
    whole = Window.partitionBy(F.lit(0))
    backwards = whole.orderBy(F.desc("cell")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = F.min(F.when(F.col("node_shard").isNotNull(), F.struct("cell", "node_shard"))).over(whole)["node_shard"]
    following = F.coalesce(F.last("node_shard", True).over(backwards), first)
    return (spark.range(cells).withColumnRenamed("id", "cell").join(F.broadcast(nodes), "cell", "left")
            .withColumn("home", following))


def _placements(counts: DataFrame, docs: DataFrame, shards: int, seed: int) -> DataFrame:
    """For each cell the runs of its documents, by rank, that go to one shard: an array of
    ``(upto, shard, slot)``, where ``slot`` minus ``upto`` shifts a rank to its place in the shard."""
    ring = _ring(docs, shards, seed).join(counts, "cell", "left").fillna(0, ["n"])
    whole = Window.partitionBy(F.lit(0))
    at_home = Window.partitionBy("home")
    clockwise = at_home.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("n").over(whole)
    ring = cut_lineage(
        ring.withColumn("room", F.floor(total / shards) + (F.col("home") < total % shards).cast("int"))
        .withColumn("earlier", F.coalesce(F.sum("n").over(clockwise), F.lit(0)))
        .withColumn("stay", F.greatest(F.lit(0), F.least("n", F.col("room") - F.col("earlier"))))
        .withColumn("leave", F.col("n") - F.col("stay")))

    # Room left in a shard lies at its virtual nodes, in equal parts.
    shard = (ring.groupBy("home").agg(F.first("room").alias("room"), F.sum("stay").alias("taken"))
             .withColumnRenamed("home", "node_shard"))
    own = Window.partitionBy("node_shard")
    rank, nodes = F.row_number().over(own.orderBy("cell")), F.count("*").over(own)
    free = F.col("room") - F.col("taken")
    places = (ring.where("node_shard IS NOT NULL").select("cell", "node_shard").join(F.broadcast(shard), "node_shard")
              .withColumns({"from": F.floor(free * (rank - 1) / nodes), "to": F.floor(free * rank / nodes)})
              .select("cell", "node_shard", (F.col("taken") + F.col("from")).alias("slot"),
                      (F.col("to") - F.col("from")).alias("free")))

    # Walk clockwise from the cell up to which free places most outnumber leaving documents: from
    # there on, the k-th free place never comes before the k-th leaving document.
    along = Window.partitionBy(F.lit(0)).orderBy("cell")
    balance = F.sum(F.col("leave") - F.col("free")).over(along)
    walk = (ring.select("cell", "leave", "stay").join(places, "cell", "left").fillna(0, ["free"])
            .withColumn("balance", balance))
    start = F.min(F.struct("balance", "cell")).over(whole)["cell"]
    walk = walk.withColumn("step", F.pmod(F.col("cell") - start - 1, F.lit(1 << CELL_BITS)))
    so_far = Window.partitionBy(F.lit(0)).orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    walk = cut_lineage(walk.withColumns({"first_leaving": F.coalesce(F.sum("leave").over(so_far), F.lit(0)),
                                         "first_free": F.coalesce(F.sum("free").over(so_far), F.lit(0))}))

    # Leaving documents and free places are two cuts of the same numbers 0, 1, 2, ...
    leaving = walk.where("leave > 0").select(
        F.col("first_leaving").alias("number"), F.struct("cell", "stay", "first_leaving").alias("source"),
        F.lit(None).cast("struct<node_shard:int,slot:bigint,first_free:bigint>").alias("target"))
    free_places = walk.where("free > 0").select(
        F.col("first_free").alias("number"),
        F.lit(None).cast(leaving.schema["source"].dataType).alias("source"),
        F.struct("node_shard", "slot", "first_free").alias("target"))
    numbered = Window.partitionBy(F.lit(0)).orderBy("number")
    pieces = (leaving.union(free_places)
              .groupBy("number").agg(F.max("source").alias("source"), F.max("target").alias("target"))
              .withColumns({"source": F.last("source", True).over(numbered),
                            "target": F.last("target", True).over(numbered)})
              .select(F.col("source.cell").alias("cell"),
                      (F.col("source.stay") + F.col("number") - F.col("source.first_leaving")).alias("start"),
                      F.col("target.node_shard").alias("shard"),
                      (F.col("target.slot") + F.col("number") - F.col("target.first_free")).alias("slot")))
    home = ring.where("stay > 0").select("cell", F.lit(0).cast("bigint").alias("start"),
                                         F.col("home").alias("shard"), F.col("earlier").alias("slot"))
    return (home.union(pieces).groupBy("cell")
            .agg(F.sort_array(F.collect_list(F.struct("start", "shard", "slot")), False).alias("runs")))


def assign_shards(docs: DataFrame, shards: int, keys: tuple[str, ...] = ("doc_id", "text"),
                  seed: int = 11) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot`` (from 0, without gaps in a shard); columns of
    these names are replaced. Shards hold equal numbers of rows, or one more.

    A row's place on the ring depends on its ``keys``. With the text or a hash of it among them,
    rows with NULL or repeated ids don't meet in one cell. An empty table gives an empty result.
    """
    own = F.struct(*(c for c in docs.columns if c.lower() not in ("shard", "slot")))  # so that no name clashes
    placed = docs.select(own.alias("own"), F.xxhash64(F.lit(seed + 1), *keys).alias("ring place"))
    cell = F.shiftrightunsigned("ring place", 64 - CELL_BITS)
    counts = cut_lineage(placed.groupBy(cell.alias("cell")).agg(F.count("*").alias("n")))
    runs = cut_lineage(_placements(counts, docs, shards, seed))
    inside = Window.partitionBy("cell").orderBy("ring place", *(F.col("own")[k] for k in keys))
    run = F.expr("filter(runs, r -> r.start <= rank)[0]")
    return (placed.withColumn("cell", cell).withColumn("rank", F.row_number().over(inside) - 1)
            .join(F.broadcast(runs), "cell").withColumn("run", run)
            .select("own.*", "run.shard", (F.col("run.slot") + F.col("rank") - F.col("run.start")).alias("slot")))
