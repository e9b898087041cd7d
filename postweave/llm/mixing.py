"""Mixes sources to target shares over a training run whose weights change with time.

Sources share ``mix_ratio`` times all words by weight, none above ``max_epochs`` times its own size. A
source's documents stand in hash order on a line of words that repeats for every epoch; the mix takes
the line up to the source's target and cuts the document that lies across it. A copy's training
position comes from the words before it on that line: the integral of the source's weight schedule says
how many of its words are due by each moment, and the inverse of that says when the copy's first word
is due.

The words before a document are those of the earlier hash slots of its source, from a small table of
sums, and those before it in its own slot, so a source of any size is never in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from postweave.llm.staging import staged

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
# Start and end of each weight's schedule: heavy sources fade, light ones grow.
SCHEDULES = ((1.5, 0.5), (1.0, 1.0), (0.5, 1.5))


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space and U+0009 to U+000D; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _place(id_col: Column, text: Column) -> Column:
    """Place in the hash order of a source, as a signed long; a row without an id goes by its text."""
    return F.xxhash64(F.coalesce(id_col.cast("string"), text))


def _slot(place: Column) -> Column:
    return F.shiftright(place, 48)


def _key(source: Column) -> Column:
    """A source as text that is never null, so that joins and windows deal it out alike."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def first_words(text: Column, count: Column) -> Column:
    """``text`` up to its word number ``count`` and the white space after that."""
    pieces = F.split(text, r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    leading = F.when(text.rlike(r"\A[\x20\x09-\x0D]"), 1).otherwise(0)
    return F.array_join(F.slice(pieces, F.lit(1), (count + leading).cast("int")), "")


def _pick(values, rank: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), (rank % len(values) + 1).cast("int"))


def source_targets(sizes: DataFrame, mix_ratio: float = 1.5, max_epochs: int = 2) -> DataFrame:
    """Target of each source from ``(source, size)`` rows, one per source.

    Weights 5, 2, 1 repeat over the sources by code point, null last. What a source would get above
    ``max_epochs`` times its size is shared out by weight among the others. Filling up in the order of
    size to weight finds the common words-per-weight level in one pass.
    """
    ranked = (sizes.select("source", F.col("size").alias("source_size"))
              .withColumn("rank", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
              .withColumn("weight", _pick(WEIGHTS, F.col("rank")))
              .withColumn("limit", F.col("source_size") * max_epochs))
    order = Window.orderBy(F.col("limit") / F.col("weight"), "rank")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy()) * mix_ratio
    level = (total - F.coalesce(F.sum("limit").over(before), F.lit(0))) / F.sum("weight").over(after)
    reached = ranked.withColumn("level", level).withColumn(
        "level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level")))
        .over(Window.partitionBy()))
    return reached.select(
        "source", "rank", "source_size",
        F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight")).alias("target"))


def training_moment(share: Column, start: Column, end: Column) -> Column:
    """When (0 to 1) a share of a source's words is due, if its weight goes from start to end linearly.

    By time t, ``(2 * start * t + (end - start) * t * t) / (start + end)`` of them are due; this is the
    inverse.
    """
    bend = end - start
    return F.when(bend == 0, share).otherwise(
        (F.sqrt(start * start + bend * (start + end) * share) - start) / bend)


def _dealt(docs: DataFrame, kept: list[str], id_col: str, text_col: str, source_col: str, mix_ratio: float,
           max_epochs: int) -> DataFrame:
    """Every row with its ``kept`` columns as ``_row``, its place and size, the size and target of its
    source, and ``_copies``: the words and the training position of each copy that the mix takes."""
    text, source = F.col(text_col), F.col(source_col)
    place = _place(F.col(id_col), text)
    slots = staged(docs.groupBy(source.alias("source"), _slot(place).alias("_slot")).agg(
        F.sum(word_count(text)).alias("size")), "mix-slots")
    targets = source_targets(slots.groupBy("source").agg(F.sum("size").alias("size")), mix_ratio, max_epochs)
    before = F.sum("size").over(Window.partitionBy("_key").orderBy("_slot")) - F.col("size")
    plan = (slots.select(_key(F.col("source")).alias("_key"), "_slot", "size")
            .select("_key", "_slot", before.alias("_before"))
            .join(targets.withColumn("_key", _key(F.col("source"))).drop("source"), "_key"))
    inside = Window.partitionBy("_key", "_slot").orderBy("_place", "_tie").rowsBetween(Window.unboundedPreceding, -1)
    rows = (docs.select(F.struct(*[F.col(c) for c in kept]).alias("_row"), _key(source).alias("_key"),
                        _slot(place).alias("_slot"), place.alias("_place"), F.xxhash64(text).alias("_tie"),
                        word_count(text).alias("_size"))
            .withColumn("_inside", F.coalesce(F.sum("_size").over(inside), F.lit(0)))
            .join(plan, ["_key", "_slot"])
            .withColumn("_start", F.col("_before") + F.col("_inside"))
            .withColumn("_goal", F.round("target").cast("long")))
    start = lambda epoch: F.col("_start") + epoch * F.col("source_size")
    schedule = [_pick([pair[i] for pair in SCHEDULES], F.col("rank")) for i in (0, 1)]
    epochs = F.filter(F.sequence(F.lit(0), F.lit(max_epochs - 1)), lambda epoch: start(epoch) < F.col("_goal"))
    return rows.withColumn("_copies", F.transform(epochs, lambda epoch: F.struct(
        F.least(F.col("_size"), F.col("_goal") - start(epoch)).alias("words"),
        training_moment(start(epoch) / F.col("_goal"), *schedule).alias("position"))))


def mix_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
               mix_ratio: float = 1.5, max_epochs: int = 2) -> DataFrame:
    """``(doc_id, size, source_size, target, taken, positions)`` of every row, in order of first use.

    Sizes are in words. ``taken`` counts the words of all copies that :func:`mix` returns, which add up to
    the source's target, and ``positions`` has the moment (0 to 1) at which each copy is due; it is empty
    for rows left out, which come last. A null text has size 0; null sources are one source.
    """
    shares = _dealt(docs.withColumnRenamed(id_col, "doc_id"), ["doc_id"], "doc_id", text_col, source_col,
                    mix_ratio, max_epochs)
    return (shares.select(
        "_row.doc_id", F.col("_size").alias("size"), "source_size", "target",
        F.aggregate("_copies", F.lit(0).cast("long"), lambda sum_, copy: sum_ + copy.words).alias("taken"),
        F.col("_copies.position").alias("positions"),
        F.coalesce(F.get("_copies", F.lit(0)).position, F.lit(1.0)).alias("_first"), "_place")
        .repartitionByRange("_first", "_place").sortWithinPartitions("_first", "_place").drop("_first", "_place"))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        mix_ratio: float = 1.5, max_epochs: int = 2) -> DataFrame:
    """The rows of the mix, repeated as often as taken, in training order.

    Columns stay as they are, but the text that lies across its source's target ends there.
    """
    copies = _dealt(docs, docs.columns, id_col, text_col, source_col, mix_ratio, max_epochs).select(
        "_row", "_place", "_size", F.explode("_copies").alias("_copy"))
    text, words = F.col("_row")[text_col], F.col("_copy.words")
    cut = F.when(words < F.col("_size"), first_words(text, words)).otherwise(text)
    return (copies.select(F.col("_row").withField(text_col, cut).alias("_row"), "_copy.position", "_place")
            .repartitionByRange("position", "_place").sortWithinPartitions("position", "_place").select("_row.*"))
