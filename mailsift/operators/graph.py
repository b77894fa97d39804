"""The who-writes-to-whom graph: edges, domain matrix, connected components and PageRank.

Both iterative algorithms are DataFrame loops that store every round in the session's checkpoint
folder, so a lost executor recomputes at most one round.
"""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.functions import addresses as A
from mailsift.session import checkpoint_root, scratch_path, stored


def communication_edges(mail: DataFrame) -> DataFrame:
    """Messages per (sender, recipient): recipients of to, cc and bcc together, trimmed,
    empty items dropped, each counted once per message."""
    return (
        mail.select(F.col("from").alias("sender"), F.explode(A.clean_recipients("to", "cc", "bcc")).alias("recipient"))
        .groupBy("sender", "recipient")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def domain_traffic_matrix(mail: DataFrame) -> DataFrame:
    """Deliveries between sender and recipient domains; each recipient counted once per
    message, compared trimmed and case-insensitively."""
    recipients = F.array_distinct(F.transform(A.clean_recipients("to", "cc", "bcc"), lambda r: F.lower(r)))
    return (
        mail.select(A.domain("from").alias("sender_domain"), F.explode(recipients).alias("_r"))
        .where(F.col("sender_domain").isNotNull())
        .select("sender_domain", A.domain("_r").alias("recipient_domain"))
        .where(F.col("recipient_domain").isNotNull())
        .groupBy("sender_domain", "recipient_domain")
        .agg(F.count(F.lit(1)).alias("deliveries"))
    )


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionAll(edges.select(F.col("b").alias("u"), F.col("a").alias("v")))


def _star_round(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step over edges (a < b).

    Each node's smallest neighbour is stored before it is joined to the edges. Both sides of
    the join are then plain shuffles, so adaptive execution can split a hub's edges over tasks.
    """
    near = _both_ways(edges)
    low = stored(near.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "components-large")
    pairs = near.where("v > u").join(low, "u").select(F.col("m").alias("a"), F.col("v").alias("b")).where("a <> b").distinct()
    pairs = stored(pairs, "components-pairs")
    low = stored(pairs.groupBy("b").agg(F.min("a").alias("m")), "components-small")
    linked = pairs.join(low, "b").select(F.col("m").alias("a"), F.greatest("a", "m").alias("v")).where("a <> v")
    return linked.unionAll(low.select("m", "b")).toDF("a", "b").distinct()


def component_roots(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(node, root) for every node of ``edges`` (two columns of one orderable type).

    The root is the smallest node reachable from a node, itself included. Edges from a node to
    itself add the node; edges with a null end are left out. Alternating large-star and
    small-star rounds (Kiveris et al., 2014) turn each component into a star around its root in
    a logarithmic number of rounds. Raises if ``max_rounds`` were not enough.
    """
    checkpoint_root(edges.sparkSession)
    edges = stored(edges.toDF("a", "b").where("a is not null and b is not null").distinct(), "components-edges")
    nodes = edges.select(F.col("a").alias("node")).unionAll(edges.select("b")).distinct()
    summary = [F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")]
    stars = stored(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a <> b").distinct(), "components")
    state = stars.agg(*summary).first()
    for _ in range(max_rounds):
        if not state[0]:
            break
        before, stars = state, stored(_star_round(stars), "components")
        state = stars.agg(*summary).first()
        if state == before:
            break
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    roots = stars.select(F.col("b").alias("node"), F.col("a").alias("root"))
    return nodes.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root"))


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Component of every address, named by its smallest address (binary order)."""
    return component_roots(edges.select("sender", "recipient"), max_rounds).toDF("address", "component")


#: Links of one sender that one task propagates at most, about.
LINKS_PER_PIECE = 10_000


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-9, max_rounds: int = 1000) -> DataFrame:
    """PageRank over sender to recipient edges weighted by messages; ranks sum to 1.

    Rank held by nodes without out-edges is spread evenly over all nodes. Power iteration
    stops when no rank changes by more than the share ``tol`` of itself in a round, and raises
    if ``max_rounds`` were not enough. Per round, the only values that reach the driver are two numbers.

    The links are written once as a table bucketed by source under the checkpoint folder, so
    every round joins the ranks to them without moving the edge list again. A busy sender's
    links are split into pieces in buckets of their own, each joined by a copy of its rank.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    w = stored(edges.select(F.col("sender").alias("src"), F.col("recipient").alias("dst"), F.col("messages").cast("double").alias("w")), "pagerank-edges")
    pieces = F.ceil(F.count(F.lit(1)) / LINKS_PER_PIECE).cast("int").alias("pieces")
    out = stored(w.groupBy("src").agg(F.sum("w").alias("out_w"), pieces), "pagerank-senders")
    shares = w.join(out, "src").select("src", F.pmod(F.xxhash64("dst"), F.col("pieces")).cast("int").alias("piece"), "dst", (F.col("w") / F.col("out_w")).alias("share"))
    links_table = f"mailsift_pagerank_links_{uuid.uuid4().hex[:12]}"
    shares.write.bucketBy(parts, "src", "piece").option("path", scratch_path(spark, "pagerank-links")).saveAsTable(links_table)
    try:
        return _power_iteration(spark, w, out, spark.table(links_table), damping, tol, max_rounds)
    finally:
        # Only the catalog entry is dropped; the files of an external table stay.
        spark.sql(f"DROP TABLE IF EXISTS {links_table}")


def _power_iteration(spark, w, out, links, damping, tol, max_rounds):
    """Rounds of rank propagation over ``links`` (src, piece, dst, share), each stored."""
    ids = w.select(F.col("src").alias("id")).union(w.select(F.col("dst").alias("id"))).distinct()
    nodes = stored(ids.join(out.select(F.col("src").alias("id"), "pieces"), "id", "left"), "pagerank-nodes")
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "address string, rank double")
    ranks = nodes.withColumn("rank", F.lit(1.0 / n))
    dangling = nodes.where(F.col("pieces").isNull()).count() / n
    for _ in range(max_rounds):
        sending = ranks.where("pieces is not null").select(F.col("id").alias("src"), F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece"), "rank")
        incoming = links.join(sending, ["src", "piece"]).groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("rank") * F.col("share")).alias("inc"))
        base = (1.0 - damping) / n + damping * dangling / n
        rank = (F.lit(base) + F.lit(damping) * F.coalesce("inc", F.lit(0.0))).alias("rank")
        nxt = stored(ranks.withColumnRenamed("rank", "old").join(incoming, "id", "left").select("id", "pieces", "old", rank), "pagerank-round")
        stats = nxt.agg(
            F.max(F.abs(F.col("rank") - F.col("old")) / F.col("old")).alias("delta"),
            F.coalesce(F.sum(F.when(F.col("pieces").isNull(), F.col("rank"))), F.lit(0.0)).alias("dangling"),
        ).first()
        ranks, dangling = nxt.drop("old"), stats["dangling"]
        if stats["delta"] < tol:
            return ranks.select(F.col("id").alias("address"), "rank")
    raise RuntimeError(f"ranks did not settle in {max_rounds} rounds")


# ---- SQL statements of the results (DuckDB, over the stored tables as views) ----------------

_CLEAN = (
    "list_distinct(list_filter(list_transform(flatten([coalesce(\"to\", []), coalesce(cc, []), coalesce(bcc, [])]), "
    "lambda x: regexp_replace(x, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g')), lambda x: x <> ''))"
)

COMMUNICATION_EDGES_SQL = f"""
SELECT sender, recipient, count(*) AS messages FROM (
  SELECT "from" AS sender, unnest({_CLEAN}) AS recipient FROM mail_archive)
GROUP BY 1, 2
"""

_DOMAIN = (
    "CASE WHEN strpos({a}, '@') > 0 THEN lower(regexp_replace(regexp_replace("
    "regexp_replace(string_split({a}, '@')[-1], '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g'), '>$', ''), "
    "'^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g')) END"
)

DOMAIN_TRAFFIC_MATRIX_SQL = f"""
SELECT sender_domain, recipient_domain, count(*) AS deliveries FROM (
  SELECT {_DOMAIN.format(a='"from"')} AS sender_domain, {_DOMAIN.format(a='r')} AS recipient_domain FROM (
    SELECT "from", unnest(list_distinct(list_transform({_CLEAN}, lambda x: lower(x)))) AS r FROM mail_archive))
WHERE sender_domain IS NOT NULL AND recipient_domain IS NOT NULL
GROUP BY 1, 2
"""
