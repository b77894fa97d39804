"""Even shards that keep equal texts together, by balanced label propagation.

Documents with equal texts are linked. Every document starts in a shard of its own choosing; in
each round, linked documents move towards the shard that holds most of their neighbours, as far
as that shard's quota has room. Equal texts behave alike, so a round works on counts per text
and shard: even a text that a third of all documents share is at most one row per shard.
Documents without links fill what is left. Everything is DataFrame code.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsift.session import stored

#: Rows that one window sorts, about; more rows are spread over more windows.
ROWS_AT_ONCE = 100_000
#: Rounds stop after so many in a row that leave texts in no fewer pieces.
PATIENCE = 2


def _by_shard(values: list[int], shard: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v).cast("long") for v in values]), shard + 1)


def _loads(table: DataFrame, shards: int, amount: str) -> list[int]:
    """Sum of ``amount`` per shard: as many numbers as there are shards."""
    found = {r[0]: r[1] for r in table.groupBy("shard").agg(F.sum(amount)).collect()}
    return [found.get(s, 0) for s in range(shards)]


def _spread(amount: int, shards: int) -> int:
    return 1 + amount // (shards * ROWS_AT_ONCE)


def _propagate(state: DataFrame, shards: int, quota: int, spread: int) -> DataFrame:
    """One round over ``state`` (text, shard, n): minorities move to their text's home shard.

    The home is where most copies are, among shards with room if there are any. A text too
    frequent for one shard has as many homes as it fills. Moves into a shard are accepted until
    its room is used up, those of rare texts first, so that a very frequent one does not keep
    many others apart; the room is dealt evenly over ``spread`` windows.
    """
    room = [max(0, quota - x) // spread for x in _loads(state, shards, "n")]
    copies = Window.partitionBy("text")
    best = copies.orderBy((_by_shard(room, F.col("shard")) > 0).desc(), F.col("n").desc(), F.xxhash64("text", "shard"))
    ranked = state.withColumns({"place": F.row_number().over(best) - 1, "all": F.sum("n").over(copies)}).withColumn("homes", F.ceil(F.col("all") / quota))
    places = F.array_sort(F.collect_list(F.struct("place", "shard")).over(copies))
    ranked = ranked.withColumn("home", F.element_at(places, (F.col("place") % F.col("homes") + 1).cast("int"))["shard"])
    moving = F.when(F.col("home") != F.col("shard"), F.col("n")).otherwise(0)
    queue = Window.partitionBy("home", F.pmod(F.xxhash64("text"), F.lit(spread))).orderBy("all", "text", "shard")
    before = F.sum("moving").over(queue) - F.col("moving")
    taken = F.greatest(F.lit(0), F.least(F.col("moving"), _by_shard(room, F.col("home")) - before))
    moved = ranked.withColumn("moving", moving).withColumn("taken", taken)
    parts = F.array(F.struct("shard", (F.col("n") - F.col("taken")).alias("n")), F.struct(F.col("home").alias("shard"), F.col("taken").alias("n")))
    return moved.select("text", F.inline(parts)).where("n > 0").groupBy("text", "shard").agg(F.sum("n").alias("n"))


def _settled(rows: DataFrame, shards: int, quota: int) -> DataFrame:
    """Where the copies of each repeated text go: (text, copies, parts), after all rounds.

    ``parts`` lists the shards with the running number of copies up to and with each.
    """
    copies = Window.partitionBy("text")
    counted = rows.groupBy("text", "shard").agg(F.count(F.lit(1)).alias("n")).withColumn("all", F.sum("n").over(copies))
    state = stored(counted.where("all > 1").drop("all"), "linked-texts")
    linked = state.count()
    spread = _spread(linked, shards)
    latest, pieces, idle = state, linked, 0
    while idle < PATIENCE:
        latest = stored(_propagate(latest, shards, quota, spread), "linked-texts")
        left = latest.count()
        idle = 0 if left < pieces else idle + 1
        if left <= pieces:
            state, pieces = latest, left
    running = state.withColumn("upto", F.sum("n").over(copies.orderBy("shard")))
    return stored(running.groupBy("text").agg(F.max("upto").alias("copies"), F.array_sort(F.collect_list(F.struct("upto", "shard"))).alias("parts")), "homes")


def _level(rows: DataFrame, total: int, shards: int) -> DataFrame:
    """Number the rows of each shard from 0 and move what is over its quota into free slots.

    Quotas differ by at most one. Rows without links (``linked`` false) come last in a shard
    and so are the first to move.
    """
    spread = _spread(total, shards)
    part = F.pmod(F.xxhash64("row"), F.lit(spread)) + F.when(F.col("linked"), 0).otherwise(spread)
    rows = stored(rows.withColumn("part", part), "placed-rows")
    sizes = rows.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
    first = sizes.select("shard", "part", (F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")).alias("first"))
    rank = F.row_number().over(Window.partitionBy("shard", "part").orderBy("row")) - 1
    ranked = rows.withColumn("rank", rank).join(stored(first, "shard-parts"), ["shard", "part"]).withColumn("slot", F.col("first") + F.col("rank"))
    quota = [total // shards + (s < total % shards) for s in range(shards)]
    have = _loads(sizes, shards, "n")
    over = [max(0, h - q) for h, q in zip(have, quota)]
    free = [max(0, q - h) for h, q in zip(have, quota)]
    over_before, free_upto = [0, *accumulate(over)][:-1], list(accumulate(free))
    number = _by_shard(over_before, F.col("shard")) + F.col("slot") - _by_shard(quota, F.col("shard"))
    upto = F.array(*[F.lit(x).cast("long") for x in free_upto])
    new = F.size(F.filter(upto, lambda x: x <= F.col("number")))
    ranked = ranked.withColumn("number", F.when(F.col("slot") >= _by_shard(quota, F.col("shard")), number)).withColumn("new", F.when(F.col("number").isNotNull(), new))
    base = [h - (u - f) for h, u, f in zip(have, free_upto, free)]
    return ranked.withColumns(
        {"shard": F.coalesce("new", "shard").cast("int"), "slot": F.when(F.col("new").isNotNull(), _by_shard(base, F.col("new")) + F.col("number")).otherwise(F.col("slot")).cast("long")}
    )


def balanced_shards(docs: DataFrame, shards: int, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, size, text_crc32, shard, slot) for every row of ``docs``.

    Row counts of the shards differ by at most one, and slots number a shard's rows from 0.
    ``size`` is the UTF-8 length of the text plus 16; a null text counts as an empty one.
    Repeated rows and rows without an id are placed like any others. Texts are read once and
    never shuffled; rows are told apart by a number given when the narrow columns are stored.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    row = F.monotonically_increasing_id().alias("row")
    rows = docs.select(F.col(id).alias("id"), (F.octet_length(content) + 16).cast("long").alias("size"), F.crc32(content).alias("text_crc32"), F.xxhash64(content).alias("text"), row)
    rows = stored(rows, "rows-to-place")
    total = rows.count()
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int"))
    homes = _settled(rows, shards, max(1, -(-total // shards)))
    share = F.pmod(F.xxhash64("row", F.lit("copy")), F.col("copies"))
    home = F.element_at(F.filter("parts", lambda p: p["upto"] > share), 1)["shard"]
    placed = rows.join(homes, "text", "left").select("id", "size", "text_crc32", "row", F.coalesce(F.when(F.col("copies").isNotNull(), home), "shard").alias("shard"), F.col("copies").isNotNull().alias("linked"))
    return _level(placed, total, shards).select(F.col("id").alias(id), "size", "text_crc32", "shard", "slot")
