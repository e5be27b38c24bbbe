"""Temperature mixing of sources.

A source with token share p gets a weight in proportion to p to the power a.
At a = 1 the corpus stays as it is; smaller exponents lift small sources, which
are then repeated. The exponent is bisected down to where either the most
repeated source reaches its limit or the mix reaches a target entropy. The
budget is the one at which the least lifted source is read exactly once, so no
document is lost.

Each pass over a source is a fresh permutation of its documents in blocks; the
last pass stops at the block where the source's token budget ends.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from pitchside.llm.tables import free_name, written

BLOCKS = 4096
_BRANCHES = 32


def word_count(text: Column) -> Column:
    """Words between white space; 0 for null and empty texts."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mixing_exponent(sources: DataFrame, max_passes: float, target_entropy: float | None = None,
                    steps: int = 6) -> float:
    """The smallest exponent in [0, 1] that keeps both limits.

    ``sources`` has one row per source with positive ``tokens``. Repetition and
    entropy both rise as the exponent falls. Each step narrows the bracket
    32-fold with one aggregation over the sources, so their number is free.
    ``target_entropy`` is in nats.
    """
    low, high = 0.0, 1.0
    lift = sources.select(F.log("tokens").alias("x")).crossJoin(
        sources.agg(F.max(F.log("tokens")).alias("most"), F.min(F.log("tokens")).alias("least")))
    for _ in range(steps):
        grid = [low + (high - low) * i / _BRANCHES for i in range(_BRANCHES + 1)]
        x = F.col("x") - F.col("most")
        found = (lift.withColumn("a", F.explode(F.array(*[F.lit(g) for g in grid])))
                 .groupBy("a").agg(
                     F.sum(F.exp(F.col("a") * x)).alias("z"),
                     F.sum(F.exp(F.col("a") * x) * F.col("a") * x).alias("s"),
                     F.max((1 - F.col("a")) * (F.col("most") - F.col("least"))).alias("passes"))
                 .collect())
        allowed = [r["a"] for r in found
                   if r["passes"] <= math.log(max_passes) + 1e-12
                   and (target_entropy is None or math.log(r["z"]) - r["s"] / r["z"] <= target_entropy)]
        high = min(allowed, default=1.0)
        low = max([g for g in grid if g < high], default=0.0)
        if high == 0.0:
            break
    return high


def mix_sources(docs: DataFrame, max_passes: float = 2.0, target_entropy: float | None = None,
                seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """``docs`` with each row repeated as its source's weight asks.

    Adds ``mix_pass`` (0 for the first copy) and ``mix_order`` in [0, 1), the
    place in the mix: sorting by it spreads every source evenly at its weight.
    Documents without a source form a source of their own. Documents without any
    word are read once, whatever their source's weight, since a second reading adds
    nothing. Repeated rows share one place. An empty table stays empty.
    """
    if max_passes < 1:
        raise ValueError("max_passes must be at least 1")
    source, tokens = F.col(source_col), word_count(F.col(text_col))

    def place(number: Column) -> Column:
        """A document's place in [0, 1) in one pass's permutation."""
        drawn = F.xxhash64(F.lit(seed), number.cast("int"), F.col(id_col), F.crc32(text_col))
        return F.pmod(drawn, F.lit(1 << 52)) / float(1 << 52)

    # Tokens of each block of each permutation that can be the last, unfinished pass.
    last = math.ceil(max_passes) - 1
    blocks = written(
        docs.select(source.alias("source"), tokens.alias("tokens"),
                    F.array(*[F.floor(place(F.lit(n)) * BLOCKS).cast("int")
                              for n in range(1, last + 1)]).cast("array<int>").alias("in_pass"))
        .select("source", "tokens", F.posexplode_outer("in_pass").alias("pass", "block"))
        .groupBy("source", "pass", "block").agg(F.sum("tokens").alias("tokens")), "mix_blocks")
    sources = written(
        blocks.where(F.coalesce("pass", F.lit(0)) == 0).groupBy("source")
        .agg(F.sum("tokens").alias("tokens")), "mix_sources")
    with_words = sources.where("tokens > 0")
    exponent = mixing_exponent(with_words, max_passes, target_entropy) if with_words.head(1) else 1.0
    most = with_words.agg(F.max("tokens").alias("most"))
    passes = F.when(F.col("tokens") > 0,
                    F.least(F.pow(F.col("most") / F.col("tokens"), 1 - exponent), F.lit(float(max_passes)))
                    ).otherwise(1.0)
    quota = sources.crossJoin(most).select("source", F.round(passes, 6).alias("passes"), "tokens")
    full = F.floor("passes")
    quota = quota.select("source", full.cast("int").alias("full"),
                         ((F.col("passes") - full) * F.col("tokens")).alias("rest"))
    # The unfinished pass takes the blocks whose running total fits the rest of the budget.
    running = Window.partitionBy("b.source").orderBy("block")
    b, q = blocks.alias("b"), quota.alias("q")
    cut = (b.join(q, F.col("b.source").eqNullSafe(F.col("q.source")) & (F.col("b.pass") == F.col("q.full") - 1))
           .select("b.source", "block", "rest", F.sum("b.tokens").over(running).alias("upto"))
           .groupBy("source").agg(
               F.coalesce(F.max(F.when((F.col("upto") <= F.col("rest")) & (F.col("upto") > 0), F.col("block") + 1)), F.lit(0)).alias("cut")))
    plan = written(
        q.join(cut.alias("c"), F.col("q.source").eqNullSafe(F.col("c.source")), "left")
        .select(F.col("q.source").alias("source"), "full",
                F.coalesce("cut", F.lit(0)).alias("cut")), "mix_plan")

    names = {n: free_name(docs, f"mix_{n}_of_source") for n in ("source", "full", "cut")}
    plan = plan.select(*[F.col(c).alias(n) for c, n in names.items()])
    full = F.col(names["full"])
    in_last = F.floor(place(full) * BLOCKS) < F.col(names["cut"])
    again = F.when(F.col(text_col).rlike(r"[^\x20\x09-\x0D]"), full - 1 + in_last.cast("int")).otherwise(0)
    number, order = free_name(docs, "mix_pass"), free_name(docs, "mix_order")
    return (docs.join(plan, source.eqNullSafe(F.col(names["source"])))
            .withColumn(number, F.explode(F.sequence(F.lit(0), again)))
            .withColumn(order, (F.col(number) + place(F.col(number))) / (full + F.col(names["cut"]) / BLOCKS))
            .drop(*names.values()))
