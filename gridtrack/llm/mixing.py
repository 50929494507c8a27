"""Mixing sources to target weights: a splitting tree deals blocks of documents to output shards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtrack.llm.common import SPACED_WORD
from gridtrack.sources.store import materialize

SEED = 23

#: The number under which a source's singly taken documents are dealt to a shard, like a block.
SINGLES = 1 << 62


def word_count(text: str = "text") -> Column:
    """The number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(SPACED_WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3) -> DataFrame:
    """How much to take from each source: ``sizes`` (source, source_size) with weight and target.

    Sources in code point order, null last, take the weights in turn and share
    the sum of all sizes by weight. No target exceeds ``most`` times its
    source's size; what is cut off goes to the others by weight, until none does.
    The table has one row per source, so windows over all of it are small.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int")))
    weighted = weighted.withColumn("limit", F.col("source_size") * float(most))
    # Sources fill up in order of limit / weight; the level is where the rest still fits below its limits.
    filling = Window.orderBy(F.col("limit") / F.col("weight"), "limit", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = left / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    levels = weighted.withColumn("level", F.when(level <= F.col("limit") / F.col("weight"), level)).withColumn("rank", F.row_number().over(filling))
    level = F.min(F.when(F.col("level").isNotNull(), F.struct("rank", "level"))).over(everything)["level"]
    return levels.withColumn("target", F.least("limit", level * F.col("weight"))).select("source", "source_size", "weight", "target")


def halved(quotas: Column, node: Column) -> Column:
    """How many blocks of each source go to the first half of a node: one multivariate hypergeometric draw.

    Each block in turn goes there with the chance (places left) / (blocks left),
    which fills the half exactly and favours no combination of blocks.
    """
    total = F.aggregate(quotas, F.lit(0).cast("bigint"), lambda n, q: n + q)

    def draw(state: Column, _: Column) -> Column:
        chance = F.pmod(F.xxhash64(F.lit(SEED), node, state["blocks"]), F.lit(1 << 40)) / float(1 << 40)
        hit = (chance * state["blocks"] < state["places"]).cast("bigint")
        return F.struct((state["blocks"] - 1).alias("blocks"), (state["places"] - hit).alias("places"), (state["drawn"] + hit).alias("drawn"))

    def source(state: Column, quota: Column) -> Column:
        none = F.lit(0).cast("bigint")
        steps = F.when(quota > 0, F.sequence(F.lit(1).cast("bigint"), quota)).otherwise(F.array().cast("array<bigint>"))
        done = F.aggregate(steps, F.struct(state["blocks"].alias("blocks"), state["places"].alias("places"), none.alias("drawn")), draw)
        return F.aggregate(
            F.array(done), state,
            lambda s, d: F.struct(d["blocks"].alias("blocks"), d["places"].alias("places"), F.concat(s["taken"], F.array(d["drawn"])).alias("taken")),
        )

    start = F.struct(total.alias("blocks"), F.floor(total / 2).alias("places"), F.array().cast("array<bigint>").alias("taken"))
    return F.aggregate(quotas, start, source)["taken"]


def shard_quotas(quotas: DataFrame, depth: int) -> DataFrame:
    """Split ``quotas`` (number, quota) among 2**depth shards: rows (number, shard, first, after).

    A source's blocks, in their random order, from ``first`` up to ``after`` go to the shard.
    """
    nodes = quotas.agg(F.sort_array(F.collect_list(F.struct("number", "quota"))).alias("all")).select(
        F.lit(0).cast("bigint").alias("shard"), F.col("all.number").alias("numbers"), F.col("all.quota").alias("quotas")
    )
    for level in range(depth):
        drawn = nodes.withColumn("taken", halved(F.col("quotas"), F.col("shard") + (1 << level)))
        rest = F.zip_with("quotas", "taken", lambda q, t: q - t)
        nodes = drawn.select("numbers", F.posexplode(F.array("taken", rest)).alias("half", "quotas"), "shard").select(
            (F.col("shard") * 2 + F.col("half")).alias("shard"), "numbers", "quotas"
        )
    each = nodes.select("shard", F.explode(F.arrays_zip("numbers", "quotas")).alias("x")).select("shard", F.col("x.numbers").alias("number"), F.col("x.quotas").alias("quota"))
    after = F.sum("quota").over(Window.partitionBy("number").orderBy("shard"))
    return each.withColumn("after", after).select("number", "shard", (F.col("after") - F.col("quota")).alias("first"), "after").filter("after > first")


def mix(
    docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text", weights: Sequence[float] = (5, 2, 1),
    most: int = 3, depth: int = 4, block_words: int = 1 << 15, most_blocks: int = 1 << 16,
) -> DataFrame:
    """Plan a mix: rows (key, source, size, source_size, target, shards), one per document.

    ``shards`` names the output shard of each copy the mix takes, so its length
    is how often it takes the document: at most ``most`` times. The words taken
    from a source never exceed its target, and the gap is smaller than any
    document that could have been taken once more.

    Documents are dealt to blocks of about ``block_words`` words by a hash of
    their key (larger ones if there would be more than ``most_blocks``); one
    longer than that is a block of its own. A source's blocks are taken whole as
    often as its target allows, then in random order once more, each if it still
    fits. Single documents of the other blocks fill what is left. The blocks
    drawn are split among 2**depth shards by a tree of exact random draws, in
    which a source's single documents count as one block. All choices follow
    from keys, so reruns agree.

    Texts that are null or without words are never taken. Null is a source of its
    own, the last. Rows that share a key and source are taken alike.
    """
    sized = materialize(docs.select(F.col(key).alias("id"), F.col(source).alias("source"), word_count(text).alias("size")))
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    block_size = F.greatest(F.lit(float(block_words)), F.sum("source_size").over(Window.partitionBy()) / most_blocks)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    sources = materialize(
        sources.withColumn("block_size", block_size).withColumn("passes", passes).withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
        .withColumn("blocks", F.greatest(F.lit(1).cast("bigint"), F.ceil(F.col("source_size") / F.col("block_size"))))
        .withColumn("number", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    )
    unit = F.xxhash64(F.lit(SEED), "id")
    placed = sized.alias("d").join(sources.alias("s"), F.expr("d.source <=> s.source")).select(
        "d.*", "s.source_size", "s.target", "s.number", "s.block_size", unit.alias("unit"), F.pmod(unit, F.col("blocks")).alias("block")
    )
    units = placed.filter("size > 0").groupBy("number", "unit").agg(F.sum("size").alias("size"), F.first("block").alias("block"), F.first("block_size").alias("block_size"))
    # Blocks of one long document have negative numbers.
    own = F.when(F.col("size") > F.col("block_size"), -1 - F.shiftrightunsigned("unit", 1)).otherwise(F.col("block"))
    units = materialize(units.select("number", "unit", "size", own.alias("block")))
    words = units.groupBy("number", "block").agg(F.sum("size").alias("size")).join(sources.select("number", F.col("rest").alias("left")), "number")
    blocks = _in_turn(words.withColumn("turn", F.xxhash64(F.lit(SEED), "number", "block")), "block")
    blocks = materialize(blocks.join(sources.select("number", "passes"), "number"))
    singles = materialize(_singles(units, blocks))
    rounds = F.sequence(F.lit(1), F.col("passes") + F.col("taken").cast("int"))
    drawn = blocks.filter("passes > 0 or taken").select("number", "block", F.explode(rounds).alias("round"))
    drawn = drawn.union(singles.select("number", F.lit(SINGLES), F.lit(1)).distinct())
    turn = F.row_number().over(Window.partitionBy("number").orderBy("round", F.xxhash64(F.lit(SEED), "number", "block", "round"), "block")) - 1
    drawn = drawn.withColumn("turn", turn)
    ranges = shard_quotas(drawn.groupBy("number").agg(F.count("*").alias("quota")), depth)
    dealt = materialize(
        drawn.join(ranges, "number").filter("turn >= first and turn < after")
        .groupBy("number", "block").agg(F.sort_array(F.collect_list(F.struct("round", "shard"))).alias("rounds"))
        .select("number", "block", F.col("rounds.shard").alias("shards"))
    )
    # Few documents are long or taken singly: no more than there are blocks, and one block's for each source.
    special = units.filter("block < 0").select("number", "unit", F.col("block").alias("own"), F.lit(None).cast("array<bigint>").alias("once")).union(
        singles.join(dealt.filter(F.col("block") == SINGLES), "number").select("number", "unit", F.lit(None).cast("bigint"), "shards")
    )
    planned = placed.join(special, ["number", "unit"], "left").withColumn("block", F.coalesce("own", "block")).join(dealt, ["number", "block"], "left")
    none = F.array().cast("array<bigint>")
    shards = F.when(F.col("size") == 0, none).otherwise(F.concat(F.coalesce("shards", none), F.coalesce("once", none)))
    return planned.select(F.col("id").alias(key), F.col("source").alias(source), "size", "source_size", "target", shards.alias("shards"))


def _in_turn(rows: DataFrame, item: str) -> DataFrame:
    """Take the items (number, ``item``, size, turn, left) of each number in order of ``turn``, each if it still fits ``left``.

    Returns rows (number, ``item``, place, taken, gap); ``gap`` is what is left in the end.
    """

    def step(state: Column, x: Column) -> Column:
        fits = x["size"] <= state["left"]
        # Only the places where taking stops or starts again are noted, which are few.
        changes = F.when(fits == state["taking"], state["changes"]).otherwise(F.concat(state["changes"], F.array(state["place"])))
        left = state["left"] - F.when(fits, x["size"]).otherwise(0)
        return F.struct((state["place"] + 1).alias("place"), left.alias("left"), fits.alias("taking"), changes.alias("changes"))

    start = F.struct(F.lit(0).alias("place"), F.col("left"), F.lit(True).alias("taking"), F.array().cast("array<int>").alias("changes"))
    grouped = rows.groupBy("number").agg(F.first("left").alias("left"), F.sort_array(F.collect_list(F.struct("turn", item, "size"))).alias("items"))
    done = grouped.withColumn("end", F.aggregate("items", start, step)).select("number", "end", F.posexplode("items").alias("place", "x"))
    taken = F.size(F.filter("end.changes", lambda change: change <= F.col("place"))) % 2 == 0
    return done.select("number", F.col(f"x.{item}").alias(item), "place", taken.alias("taken"), F.col("end.left").alias("gap"))


def _singles(units: DataFrame, blocks: DataFrame) -> DataFrame:
    """The documents (number, unit) that fill the gap which the blocks leave.

    First those of one block, in random order; then, of all others, the largest
    that fit, until none does.
    """
    # A block that is left out is larger than the gap, so long documents never fit.
    others = blocks.filter("not taken and gap > 0 and block >= 0")
    opened = others.groupBy("number").agg(F.min_by("block", "place").alias("block"), F.first("gap").alias("left"))
    tried = materialize(_in_turn(units.join(opened, ["number", "block"]).withColumn("turn", F.xxhash64(F.lit(SEED), "unit")), "unit"))
    gaps = tried.groupBy("number").agg(F.first("gap").alias("left"))
    fitting = (
        units.join(others.select("number", "block"), ["number", "block"]).join(gaps, "number").filter("size <= left")
        .join(tried.filter("taken").select("number", "unit"), ["number", "unit"], "left_anti")
    )
    fitting = materialize(fitting)
    counts = fitting.groupBy("number", "left", "size", "block").agg(F.count("*").alias("n"))

    def fill(state: Column, x: Column) -> Column:
        n = F.least(x["n"], F.floor(state["left"] / x["size"]))
        wanted = F.when(n > 0, F.concat(state["wanted"], F.array(F.struct(x["size"].alias("size"), n.alias("wanted"))))).otherwise(state["wanted"])
        return F.struct((state["left"] - n * x["size"]).alias("left"), wanted.alias("wanted"))

    start = F.struct(F.col("left"), F.array().cast("array<struct<size:bigint,wanted:bigint>>").alias("wanted"))
    sizes = counts.groupBy("number", "left", "size").agg(F.sum("n").alias("n"))
    sizes = sizes.groupBy("number", "left").agg(F.sort_array(F.collect_list(F.struct("size", "n")), asc=False).alias("sizes"))
    wanted = sizes.select("number", F.explode(F.aggregate("sizes", start, fill)["wanted"]).alias("x")).select("number", "x.*")
    # Documents of one size may be many, so they are counted off block by block.
    before = F.sum("n").over(Window.partitionBy("number", "size").orderBy("block")) - F.col("n")
    cells = counts.join(wanted, ["number", "size"]).withColumn("wanted", F.col("wanted") - before).filter("wanted > 0")
    place = F.row_number().over(Window.partitionBy("number", "size", "block").orderBy("unit"))
    chosen = fitting.join(cells.select("number", "size", "block", "wanted"), ["number", "size", "block"]).withColumn("place", place).filter("place <= wanted")
    return tried.filter("taken").select("number", "unit").union(chosen.select("number", "unit"))
