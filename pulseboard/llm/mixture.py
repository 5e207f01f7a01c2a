"""Mix sources to target weights in equal blocks of words, by Sainte-Lague apportionment.

Everything is DataFrame functions.  Each source has a target number of words;
the mix is handed out in blocks of ``block`` words, each to the source with
the highest quotient ``target / (2 * blocks so far + 1)``.  A source's blocks go
to its shards the same way, and a shard takes its blocks from its documents in
a seeded order, from the start again when it has more blocks than words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from pulseboard.session import stored

WORD = r"[^\x20\x09-\x0D]+"
SHARD_DOCS = 2_000


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], total_share: float,
                   most_repeats: float) -> DataFrame:
    """The words that each source should give: (source_id, source, source_size, docs, target).

    ``sizes`` has a row per source.  Sources in code point order, null last,
    weigh ``weights``, repeating.  They share ``total_share`` times all words
    by weight; none gives over ``most_repeats`` times its own words, and what
    it can't give is shared by the others.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          (F.pmod(F.col("source_id") - 1, F.lit(len(weights))) + 1).cast("int"))
    rows = (sizes.withColumn("source_id", number).withColumn("weight", weight.cast("double"))
            .withColumn("most", F.col("source_size") * F.lit(float(most_repeats)))
            .withColumn("full_at", F.col("most") / F.col("weight")))
    # Sources fill up in the order of full_at; one is full if filling all to its level fits the total.
    filled = Window.orderBy("full_at", "source_id").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    rows = (rows.withColumn("total", F.sum("source_size").over(everything) * F.lit(float(total_share)))
            .withColumn("before", F.coalesce(F.sum("most").over(filled), F.lit(0.0)))
            .withColumn("open", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filled), F.lit(0.0)))
            .withColumn("full", F.col("before") + F.col("full_at") * F.col("open") <= F.col("total")))
    left = F.col("total") - F.coalesce(F.sum(F.when(F.col("full"), F.col("most"))).over(everything), F.lit(0.0))
    level = F.try_divide(left, F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything))
    return rows.withColumn("target", F.when(F.col("full"), F.col("most")).otherwise(F.col("weight") * level)) \
        .select("source_id", "source", "source_size", "docs", "target")


def apportion(rows: DataFrame, share: str, seats: Column, within: list[str], name: str) -> DataFrame:
    """``rows`` with whole numbers that add up to ``seats`` in each group ``within``, by Sainte-Lague.

    Highest quotients give a row between the two counts that the extreme
    divisors would; only the seats between these are ranked, at most two for
    each row, so the work doesn't grow with the number of seats.
    """
    group = Window.partitionBy(*within) if within else Window.partitionBy(F.lit(1))
    row = F.struct(*rows.columns)
    sized = (rows.select(row.alias("row"), *within, F.col(share).alias("part"), seats.cast("long").alias("seats"))
             .withColumn("sum", F.sum("part").over(group)).withColumn("rows", F.count("*").over(group)))
    part = F.coalesce(F.try_divide("part", "sum"), F.lit(0.0))
    least = F.floor(part * (F.col("seats") - F.col("rows") / 2) + 0.5 - 1e-9)
    most = F.floor(part * (F.col("seats") + F.col("rows") / 2) + 0.5 + 1e-9)
    sized = (sized.withColumn("sure", F.greatest(F.lit(0), F.coalesce(least, F.lit(0))).cast("long"))
             .withColumn("possible", F.greatest(F.col("sure"), F.coalesce(most, F.lit(0)).cast("long")))
             .withColumn("left", F.col("seats") - F.sum("sure").over(group)))
    claims = sized.withColumn("seat", F.explode(F.sequence(F.col("sure"), F.col("possible"))))
    quotient = F.when(F.col("seat") < F.col("possible"), F.col("part") / (2 * F.col("seat") + 1))
    rank = F.row_number().over((Window.partitionBy(*within) if within else Window.partitionBy(F.lit(1)))
                               .orderBy(quotient.desc_nulls_last(), "row"))
    won = (quotient.isNotNull() & (rank <= F.col("left"))).cast("long")
    return (claims.withColumn("won", won).groupBy("row").agg((F.max("sure") + F.sum("won")).alias(name))
            .select("row.*", name))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0), total_share: float = 1.5,
                most_repeats: float = 2.0, block: int = 16, seed: int = 0) -> DataFrame:
    """How many words of each document the mix takes.

    Takes doc_id, text and source, and ignores further columns.  Returns
    doc_id, size (its words), source_size, target (its source's) and taken
    (its words in the mix, repeats counted; at most ``most_repeats`` times
    size).  Null sources are one source.  A text without words (null, empty)
    gives nothing.  The same rows and seed always give the same mix.
    """
    sized = stored(docs.select("doc_id", "source", word_count("text").alias("size")), "document-sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    targets = source_targets(sources, weights, total_share, most_repeats)
    whole = F.round(F.sum("target").over(Window.partitionBy(F.lit(1))) / block)
    quotas = stored(apportion(targets.withColumn("seats", whole), "target", F.col("seats"), [], "blocks")
                    .drop("seats").withColumn("shards", F.ceil(F.col("docs") / SHARD_DOCS).cast("int")),
                    "source-quotas")
    dealt = sized.join(quotas.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", "size", "source_id", "source_size", "target", "blocks",
        F.xxhash64(F.lit(seed), "doc_id", "size").alias("place"),
        F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id"), F.col("shards")).cast("int").alias("shard"))
    shards = dealt.groupBy("source_id", "shard").agg(F.sum("size").alias("shard_size"), F.max("blocks").alias("blocks"))
    words = F.least(F.col("shard_blocks") * block, (F.col("shard_size") * most_repeats).cast("long"))
    shards = stored(apportion(shards, "shard_size", F.col("blocks"), ["source_id"], "shard_blocks")
                    .select("source_id", "shard", "shard_size", words.alias("words")), "shard-quotas")
    up_to = Window.partitionBy("source_id", "shard").orderBy("place", "doc_id") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rounds = F.coalesce(F.floor(F.try_divide("words", "shard_size")), F.lit(0))
    rest = F.col("words") - rounds * F.col("shard_size") - F.col("before")
    return (dealt.withColumn("before", F.sum("size").over(up_to) - F.col("size"))
            .join(shards, ["source_id", "shard"])
            .select("doc_id", "size", "source_size", "target",
                    (rounds * F.col("size") + F.greatest(F.lit(0), F.least(rest, F.col("size"))))
                    .cast("long").alias("taken")))


def mixed_documents(docs: DataFrame, **mix) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as ``mix_sources`` takes it, in whole documents.

    A document of which the mix takes half or more of a further copy is taken
    whole.  Texts without words are left out.  Rows that share a doc_id are each
    taken as often as the one that is taken most.
    """
    copies = (mix_sources(docs, **mix).where("size > 0").groupBy("doc_id")
              .agg(F.max(F.round(F.col("taken") / F.col("size")).cast("int")).alias("copies")).where("copies > 0"))
    copies = copies.withColumnRenamed("doc_id", "_id")
    return (docs.where(word_count("text") > 0).join(copies, docs["doc_id"].eqNullSafe(copies["_id"]))
            .select(*(docs[c] for c in docs.columns), F.explode(F.sequence(F.lit(1), copies["copies"])).alias("_copy"))
            .select(docs.columns))
