"""Prefix filtering: separate texts that share only boilerplate, with no pairwise comparison and no false negatives.

Each text's shingles are ranked from most to least frequent. If two texts share ``k`` shingles, the rarest of those has
a rank of at least ``k`` in both. Near duplicates therefore share one of their rarest shingles, while boilerplate, whose
shingles are frequent, produces no candidates. These are the prefix and positional filters of Xiao et al., "Efficient
Similarity Joins for Near Duplicate Detection" (2008). The cost is linear in the number of shingles.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number, struct, xxhash64

from tickloom.llm.batches import split_batches_by_bytes
from tickloom.llm.minhash import SLICE_BYTES, MinHash
from tickloom.llm.steps import Materializer, salted_join


def find_candidate_edges(
    texts: DataFrame, minhash: MinHash, materialize: Materializer
) -> DataFrame:
    """Return edges between the ids of ``(id, text)`` rows that connect all near duplicates, with few false positives."""
    distinct_texts = texts.distinct().withColumn("content", xxhash64("text"))
    shingles = materialize(
        distinct_texts.mapInArrow(
            partial(_shingle_batches, minhash),
            "id long, content long, n long, shingle long",
        )
    )
    # Shingles unique to one text sort last, so dropping them does not affect the other ranks.
    shared_counts = materialize(
        shingles.groupBy("shingle").count().filter(col("count") > 1)
    )
    frequency_window = Window.partitionBy("id", "content").orderBy(
        desc("count"), "shingle"
    )
    with_counts = salted_join(shingles, shared_counts, ["shingle"], "count", grows=True)
    ranked = with_counts.withColumn(
        "rank", row_number().over(frequency_window).cast("long")
    )

    # A match requires (100 + percent) * overlap >= percent * (sum of sizes), so the two margins must sum to at least 0.
    rank, size = col("rank"), col("n")
    margin = ((100 + minhash.percent) * rank - 2 * minhash.percent * size).alias(
        "margin"
    )
    prefix_shingles = materialize(
        ranked.filter(100 * rank >= minhash.percent * size).select(
            "id", "shingle", margin
        )
    )
    hubs = prefix_shingles.groupBy("shingle").agg(
        F.max(struct("margin", "id")).alias("hub"), count("*").alias("count")
    )
    candidates = salted_join(
        prefix_shingles,
        materialize(hubs.filter(col("count") > 1)),
        ["shingle"],
        "count",
        grows=True,
    )
    return candidates.filter(col("margin") + col("hub.margin") >= 0).select(
        "id", col("hub.id").alias("hub")
    )


def _shingle_batches(
    minhash: MinHash, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text", SLICE_BYTES):
        shingle_sets = minhash.shingle_sets(batch["text"])
        sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
        key_columns = {
            name: np.repeat(batch[name].to_numpy(), sizes) for name in ("id", "content")
        }
        yield pa.record_batch(
            {
                **key_columns,
                "n": np.repeat(sizes, sizes),
                "shingle": np.concatenate(shingle_sets).view(np.int64),
            }
        )
