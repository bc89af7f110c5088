"""Mix sources according to target weights, using only DataFrame operations.

Each source's documents are concatenated and split into blocks with a fixed word count. For every output shard,
the number of slots allocated to each source is sampled. A source's draws then follow a pseudorandom permutation of
its blocks, reshuffled each epoch, and the blocks are joined to the slots on the block index.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallycart.llm.documents import (
    WORD_PATTERN,
    column,
    deduplicate_by_key,
    bind_once,
    row_key,
    text_or_empty,
    unique_column_name,
    split_words,
)
from tallycart.operators.ordering import with_running_totals
from tallycart.runtime import materialize, shuffle_partitions

_SWAP_ROUNDS = 48
_TICKETS_PER_ROW = 1024
# Decimal sums are exact, so targets do not depend on the order in which weights are added.
_WEIGHT_TYPE = "decimal(26, 12)"


@dataclass(frozen=True)
class Mixture:
    """A sampled mixture of ``docs``, with one method per output format.

    ``layout`` has one row per document: its ``origin``, ``size``, and ``offset`` within its source's ``stream``.
    ``slots`` has one row per ``shard`` and ``slot``: the assigned ``stream``, ``epoch`` and ``block``, and the
    sampled ``length``. A block is shorter than ``block_words`` only if it ends an epoch or reaches a target.
    """

    docs: DataFrame
    layout: DataFrame
    slots: DataFrame
    block_words: int

    def usage(self) -> DataFrame:
        """Return each input row's ``doc_id``, ``size``, words ``taken``, and source ``source_size`` and ``target``."""
        sampled_words = (
            self._excerpts()
            .groupBy("stream", "offset", "size")
            .agg(F.sum("words").alias("taken"))
        )
        doc_usage = self.layout.join(
            sampled_words, ["stream", "offset", "size"], "left"
        ).fillna(0, ["taken"])
        return doc_usage.select(
            "origin.identity.doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "origin.source",
        )

    def blocks(self) -> DataFrame:
        """Return the training blocks: ``shard``, ``slot``, ``source``, and the ``words`` of the block in that slot."""
        spans = F.collect_list(
            F.struct("shard", "slot", "offset", "skipped", "words")
        ).alias("wanted")
        texts = self.docs.select(
            _document_key().alias("origin"), "text"
        ).dropDuplicates(["origin"])
        joined = (
            self._excerpts()
            .groupBy("origin", "offset")
            .agg(spans)
            .join(texts, "origin")
        )

        def extract_spans(words: Column) -> Column:
            return F.transform(
                "wanted",
                lambda span: span.withField("excerpt", _slice_words(words, span)),
            )

        excerpts = joined.select(
            "origin.source",
            F.inline(bind_once(split_words(F.col("text")), extract_spans)),
        )
        sorted_excerpts = F.sort_array(F.collect_list(F.struct("offset", "excerpt")))
        return excerpts.groupBy("shard", "slot", "source").agg(
            F.flatten(sorted_excerpts["excerpt"]).alias("words")
        )

    def documents(self) -> DataFrame:
        """Return the mixture with the columns of ``docs``, one row per document and epoch in which it is sampled.

        Fully sampled documents keep their text. Otherwise the text contains the sampled words, one block per line.
        """
        key_col = unique_column_name(self.docs, "origin")
        spans_col = unique_column_name(self.docs, "wanted")
        spans = F.sort_array(F.collect_list(F.struct("skipped", "words")))
        doc_epochs = self._excerpts().groupBy("origin", "offset", "size", "epoch")
        doc_epochs = doc_epochs.agg(
            F.when(F.sum("words") < F.col("size"), spans).alias(spans_col)
        )
        doc_epochs = materialize(
            doc_epochs.select(F.col("origin").alias(key_col), spans_col)
        )

        def concat_spans(words: Column) -> Column:
            return F.array_join(
                F.transform(
                    spans_col, lambda span: F.array_join(_slice_words(words, span), " ")
                ),
                "\n",
            )

        partial_text = bind_once(split_words(F.col("text")), concat_spans)
        joined = deduplicate_by_key(
            self.docs.withColumn(key_col, _document_key()), key_col
        ).join(doc_epochs, key_col)
        mixed = joined.withColumn(
            "text",
            F.when(F.col(spans_col).isNull(), F.col("text")).otherwise(partial_text),
        )
        return mixed.select(*map(column, self.docs.columns))

    def _excerpts(self) -> DataFrame:
        """Return each slot-document overlap as a word offset (``skipped``) and a word count (``words``)."""
        block_size = self.block_words
        block_ids = F.expr(
            f"sequence(offset DIV {block_size}, (offset + size - 1) DIV {block_size})"
        )
        doc_blocks = self.layout.filter("size > 0").withColumn(
            "block", F.explode(block_ids)
        )
        start = F.greatest("offset", F.col("block") * block_size)
        end = F.least(
            F.col("offset") + F.col("size"),
            F.col("block") * block_size + F.col("length"),
        )
        overlap = {
            "skipped": (start - F.col("offset")).cast("int"),
            "words": (end - start).cast("int"),
        }
        # Force a sort-merge join: Spark estimates the slots' size from the pre-explode counts and would broadcast them.
        return (
            doc_blocks.join(self.slots.hint("merge"), ["stream", "block"])
            .withColumns(overlap)
            .filter("words > 0")
        )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    shard_slots: int = 1024,
    seed: int = 42,
) -> Mixture:
    """Sample ``total_share`` of the words in ``docs``, weighting each ``source`` by its ``weight`` in ``weights``.

    Each source is capped at ``max_epochs`` epochs, and any shortfall is redistributed among the others by weight.
    Each source contributes its target, rounded to a whole word. A null source is treated like any other, sources
    without a positive weight contribute nothing, and duplicate weights are summed to 12 decimal places. Null and
    empty texts have size 0 and are never sampled. Duplicate rows count separately. The result depends on ``seed``,
    not on row order or partitioning. No step collects all sources in one task, so there can be as many as documents.
    """
    if min(block_words, shard_slots, max_epochs) < 1 or total_share < 0:
        raise ValueError(
            "Blocks, shards and epochs must be positive, and the share may not be negative."
        )
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    doc_sizes = docs.select(
        _document_key().alias("origin"),
        _source_key().alias("stream"),
        word_count.alias("size"),
    )
    # Duplicate rows are interchangeable. The unique id only lets the sort distribute them across tasks.
    doc_sizes = materialize(
        doc_sizes.withColumn("serial", F.monotonically_increasing_id())
    )
    sources = materialize(
        _compute_source_targets(doc_sizes, weights, total_share, max_epochs)
    )

    sort_keys = [F.xxhash64(F.lit(seed), "origin"), "origin", "serial"]
    end_offsets = with_running_totals(
        doc_sizes, sort_keys, {"end": F.col("size")}, ["stream"]
    ).drop("serial")
    layout = (
        end_offsets.withColumn("offset", F.col("end") - F.col("size"))
        .drop("end")
        .join(sources, "stream")
    )
    quotas = sources.withColumn("quota", F.round("target").cast("long")).filter(
        "quota > 0"
    )
    shard_counts = _sample_shard_counts(quotas, block_words, shard_slots, seed)
    return Mixture(
        docs,
        materialize(layout),
        _assign_slots(shard_counts, block_words, seed),
        block_words,
    )


def permuted(index: Column, count: Column, key: Column) -> Column:
    """Map ``index`` through the pseudorandom permutation of 0 to ``count`` - 1 determined by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which needs no lookup table or sort.
    """

    def swap_or_not(position: Column, round_key: Column) -> Column:
        partner = F.pmod(F.pmod(round_key, count) - position, count)
        return F.when(
            F.xxhash64(round_key, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    round_keys = F.transform(
        F.sequence(F.lit(1), F.lit(_SWAP_ROUNDS)),
        lambda round_num: F.xxhash64(key, round_num),
    )
    return F.aggregate(round_keys, index.cast("long"), swap_or_not)


def _source_key() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source"))


def _document_key() -> Column:
    return _source_key().withField("identity", row_key())


def _slice_words(words: Column, span: Column) -> Column:
    return F.slice(words, span["skipped"] + 1, span["words"])


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, total_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``source_size`` and allocate its ``target`` word count by water-filling.

    Sources reach their caps in order of size-to-weight ratio. Capping a prefix of them and redistributing the rest
    gives a candidate level, in words per unit weight. The highest level is the one at which no source exceeds its cap.
    """
    weight_sum = F.sum(F.col("weight").cast(_WEIGHT_TYPE))
    source_weights = weights.groupBy(_source_key().alias("stream")).agg(
        weight_sum.alias("weight")
    )
    sources = (
        doc_sizes.groupBy("stream")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "stream", "left")
    )
    sources = materialize(
        sources.withColumn("weight", F.greatest("weight", F.lit(0)).cast(_WEIGHT_TYPE))
    )
    total_words, total_weight = sources.selectExpr(
        "zeroifnull(sum(source_size))", "zeroifnull(sum(weight))"
    ).first()

    size = F.col("source_size")
    weight = F.col("weight").cast("double")
    running_totals = {"words_so_far": size, "weight_so_far": F.col("weight")}
    cumulative = with_running_totals(
        sources.filter("weight > 0"), [size / weight, "stream"], running_totals
    )
    remaining_words = (
        total_words * total_share - (F.col("words_so_far") - size) * max_epochs
    )
    remaining_weight = (F.lit(total_weight) - F.col("weight_so_far")).cast(
        "double"
    ) + weight
    level = cumulative.agg(
        F.zeroifnull(F.max(remaining_words / remaining_weight))
    ).first()[0]
    return sources.select(
        "stream",
        "source_size",
        F.least(level * weight, size * max_epochs).alias("target"),
    )


def _sample_shard_counts(
    quotas: DataFrame, block_words: int, shard_slots: int, seed: int
) -> DataFrame:
    """Sample the slot count (``drawn``) per source and shard from a multinomial conditioned on their totals.

    Every block a source must contribute gets a global index (``ticket``), and one permutation maps these to slots.
    """
    num_blocks = F.expr(
        f"(quota DIV source_size) * ceil(source_size / {block_words}) + ceil(quota % source_size / {block_words})"
    )
    total_blocks = quotas.agg(F.zeroifnull(F.sum(num_blocks))).first()[0]
    ranges = with_running_totals(quotas, ["stream"], {"end": num_blocks}).withColumn(
        "last", F.col("end") - 1
    )
    starts = F.sequence(F.col("last") - num_blocks + 1, "last", F.lit(_TICKETS_PER_ROW))
    chunks = ranges.withColumn("first", F.explode(starts)).repartition(
        shuffle_partitions(quotas.sparkSession), "first"
    )
    indices = F.sequence(
        "first", F.least(F.col("first") + _TICKETS_PER_ROW - 1, "last")
    )
    slot_index = permuted(F.col("ticket"), F.lit(total_blocks), F.lit(seed))
    assigned = chunks.withColumn("ticket", F.explode(indices)).withColumn(
        "shard", F.floor(slot_index / shard_slots)
    )
    return materialize(
        assigned.groupBy("stream", "source_size", "quota", "shard").agg(
            F.count("*").alias("drawn")
        )
    )


def _assign_slots(shard_counts: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Number each source's draws across shards and map them to blocks. A partial block always comes last per epoch."""
    end_offsets = with_running_totals(
        shard_counts, ["shard"], {"end": F.col("drawn")}, ["stream"]
    )
    by_shard = end_offsets.repartition(
        shuffle_partitions(shard_counts.sparkSession), "shard"
    )
    draws = by_shard.withColumn(
        "draw", F.explode(F.sequence(F.col("end") - F.col("drawn"), F.col("end") - 1))
    )
    num_blocks = F.ceil(F.col("source_size") / block_words)
    num_full_blocks = F.floor(F.col("source_size") / block_words)
    steps = draws.withColumns(
        {
            "epoch": F.floor(F.col("draw") / num_blocks),
            "step": F.col("draw") % num_blocks,
        }
    )

    permuted_block = permuted(
        F.col("step"), num_full_blocks, F.xxhash64(F.lit(seed), "stream", "epoch")
    )
    offset_in_epoch = F.col("step") * block_words
    remaining_quota = (
        F.col("quota") - F.col("epoch") * F.col("source_size") - offset_in_epoch
    )
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64(F.lit(seed), "stream", "draw"), "stream", "draw"
    )
    return steps.select(
        "shard",
        (F.row_number().over(shard_window) - 1).alias("slot"),
        "stream",
        "epoch",
        F.when(F.col("step") < num_full_blocks, permuted_block)
        .otherwise(F.col("step"))
        .alias("block"),
        F.least(
            F.lit(block_words), F.col("source_size") - offset_in_epoch, remaining_quota
        ).alias("length"),
    )
