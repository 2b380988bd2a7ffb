"""Mix a corpus's sources to target weights by temperature, as a plan of block permutations.

Each source's share of tokens is raised to an exponent between 0 (all sources
alike) and 1 (as they are) and normalised. The exponent is found by bisection:
the largest one whose mixture reaches a target entropy, or the smallest one
whose most repeated source stays within a repetition limit.

The weights are then realised exactly rather than by drawing at random. Every
source is dealt into blocks; each pass over it is a fresh permutation of its
blocks, and passes go on until the source's token budget is spent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hashtide.checkpoints import stored
from hashtide.llm.names import unused_name

# Blocks per source: the budget is met to within half a block, 0.05 % of the source.
BLOCKS = 1024
MAX_REPEATS = 2.0
# Exponents tried in one pass over the sources; each pass narrows the range this much.
SECTIONS = 16
PASSES = 8


def count_words(text: Column | str) -> Column:
    """Words in a text, the measure of tokens where no tokenizer has run yet."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^ \t\n\x0B\f\r]+"))


def _bisect(shares: DataFrame, passes_at) -> float:
    """Largest exponent in [0, 1] at which ``passes_at`` (a condition over all sources) holds, 0 if none does."""
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        points = [low + (high - low) * (k + 1) / SECTIONS for k in range(SECTIONS)]
        holds = shares.agg(*[passes_at(x).alias(f"x{k}") for k, x in enumerate(points)]).first()
        good = [x for x, ok in zip(points, holds) if ok]
        low, high = (max(good), min([x for x in points if x > max(good)], default=max(good))) if good else (low, points[0])
        if low == high:
            break
    return low


def exponent_for_entropy(shares: DataFrame, entropy: float) -> float:
    """The largest exponent whose mixture of ``shares(share)`` has at least this entropy, in nats."""

    def reaches(x: float) -> Column:
        raised = F.pow("share", F.lit(x))
        total = F.sum(raised)
        return F.log(total) - x * F.sum(raised * F.log("share")) / total >= entropy

    return _bisect(shares, reaches)


def exponent_for_repeats(shares: DataFrame, limit: float) -> float:
    """The smallest exponent at which no source is repeated more than ``limit`` times while the largest runs once."""
    most, least = shares.agg(F.max("share"), F.min("share")).first()
    if most is None:
        return 1.0
    # Flatter mixtures repeat small sources more, so bisect on the distance from 1.
    return 1.0 - _bisect(shares, lambda x: F.pow(F.max("share") / F.min("share"), F.lit(x)) <= limit)


def mix_sources(
    documents: DataFrame, entropy: float | None = None, max_repeats: float | None = MAX_REPEATS,
    budget: int | None = None, seed: int = 0, blocks: int = BLOCKS,
) -> DataFrame:
    """The reading plan: one row per use of a document.

    ``documents`` needs ``doc_id``, ``source`` and ``text``. With both targets
    set, the repetition limit wins. ``budget`` is the plan's tokens (words);
    by default it is the least that uses every document at least once, so
    nothing is lost and small sources are repeated up to the limit. Returns
    ``doc_id``, ``source``, ``tokens``, ``epoch`` (from 0), ``block`` and
    ``at`` in [0, 1): reading in that order meets the weights in every stretch.
    A null source is a source of its own; texts without words carry no weight
    and appear as often as their block does.
    """
    rows = documents.select("doc_id", F.to_json(F.struct("source")).alias("pool"), "source", count_words("text").cast("long").alias("tokens"))
    rows = stored(rows.withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(blocks)).cast("int")), "mixing-rows")
    return rows.join(_plan(rows, entropy, max_repeats, budget, seed, blocks), ["pool", "block"]).select(
        "doc_id", "source", "tokens", "epoch", "block", "at"
    )


def _plan(rows: DataFrame, entropy, max_repeats, budget, seed: int, blocks: int) -> DataFrame:
    """``(pool, block, epoch, at)``: which blocks of each source are read in which pass."""
    sizes = stored(rows.groupBy("pool", "block").agg(F.sum("tokens").alias("tokens")), "mixing-blocks")
    pools = sizes.groupBy("pool").agg(F.sum("tokens").alias("n"))
    total = pools.agg(F.sum("n")).first()[0] or 0
    shares = stored(pools.withColumn("share", F.col("n") / F.lit(max(total, 1))), "mixing-shares")
    used = shares.where("n > 0")
    exponent = exponent_for_entropy(used, entropy) if entropy is not None else 0.0
    if max_repeats is not None:
        exponent = max(exponent, exponent_for_repeats(used, max_repeats))
    norm, most = used.agg(F.sum(F.pow("share", F.lit(exponent))), F.max("share")).first()
    tokens = budget if budget is not None else total * (norm or 0.0) * (most or 0.0) ** (1 - exponent)
    passes = F.when(F.col("n") > 0, F.pow("share", F.lit(exponent)) / F.lit(norm or 1.0) * tokens / F.col("n")).otherwise(1.0)
    # A hair above a whole number of passes is rounding, not a wish for one more block.
    shares = shares.withColumn("passes", F.round(passes, 9)).select("pool", "n", "passes")
    wanted = sizes.join(shares, "pool").withColumn("epoch", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil("passes") - 1, F.lit(0)).cast("int"))))
    shuffled = Window.partitionBy("pool", "epoch").orderBy(F.xxhash64("pool", "epoch", "block", F.lit(seed)), "block")
    before = F.sum("tokens").over(shuffled) - F.col("tokens")
    place = F.col("epoch") + before / F.greatest("n", F.lit(1))
    return (
        wanted.withColumn("place", place)
        # A block is read if its middle lies within the source's budget.
        .where(F.col("place") + F.col("tokens") / F.greatest("n", F.lit(1)) / 2 <= F.col("passes"))
        .select("pool", "block", "epoch", (F.col("place") / F.greatest("passes", F.lit(1e-9))).alias("at"))
    )


def mixed_documents(documents: DataFrame, **targets) -> DataFrame:
    """``documents`` with each row repeated as often as :func:`mix_sources` plans it."""
    times, turn = unused_name(documents, "uses"), unused_name(documents, "use")
    uses = mix_sources(documents, **targets).groupBy("doc_id").agg(F.count("*").cast("int").alias(times))
    repeated = documents.join(uses, "doc_id").withColumn(turn, F.explode(F.sequence(F.lit(1), F.col(times))))
    return repeated.select(*[f"`{c}`" for c in documents.columns])
