"""Find tickers with similar returns using locality-sensitive hashing (LSH), avoiding an all-pairs comparison.

Each ticker's returns are reduced to a signature of the sign bits of 512 random projections (Charikar, "Similarity
Estimation Techniques from Rounding Algorithms", 2002). Two tickers differ in a bit with probability equal to their
angle divided by pi. A pair is a candidate only if it matches on every bit of at least one band and its signatures are
within a maximum Hamming distance. Exact similarity is then computed for the candidates.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    collect_list,
    explode,
    pandas_udf,
)

from tickloom.operators.comovement import join_pair_returns, pack_hourly_returns
from tickloom.operators.joins import salted_join
from tickloom.operators.returns import (
    MIN_RETURNS,
    pack_return_periods,
    unpack_return_periods,
    compute_return_norms,
)
from tickloom.workspace import materialize_lookup_table, materialize

_SIGNATURE_BITS = 512
_SIGNATURE_WORDS = _SIGNATURE_BITS // 64
_SEED = 1


def find_similar_tickers(
    returns: DataFrame,
    min_similarity: float = 0.7,
    recall: float = 0.99,
    min_returns: int = MIN_RETURNS,
) -> DataFrame:
    """Return ticker pairs whose exact cosine ``similarity`` is at least ``min_similarity``.

    A pair at the threshold is found with a probability of about ``recall``; more similar pairs have higher recall.
    """
    if not (0 < min_similarity < 1 and 0 < recall < 1):
        raise ValueError("The similarity and the recall lie strictly between 0 and 1.")
    periods = materialize(pack_return_periods(returns))
    norms = materialize_lookup_table(
        compute_return_norms(periods, min_returns).select("ticker", "length")
    )
    bands, max_hamming_distance = _plan_lsh_bands(norms.count(), min_similarity, recall)
    signatures = _compute_signatures(periods.join(norms, "ticker", "left_semi"), bands)
    candidates = materialize(_find_candidate_pairs(signatures, max_hamming_distance))

    candidate_tickers = materialize_lookup_table(
        candidates.select(
            explode(array("ticker_a", "ticker_b")).alias("ticker")
        ).distinct()
    )
    hourly_returns = materialize(
        pack_hourly_returns(
            unpack_return_periods(
                periods.join(candidate_tickers, "ticker", "left_semi")
            )
        )
    )
    return (
        join_pair_returns(candidates, hourly_returns)
        .groupBy("ticker_a", "ticker_b")
        .agg(F.sum(col("return_a") * col("return_b")).alias("dot"))
        .join(norms.toDF("ticker_a", "length_a"), "ticker_a")
        .join(norms.toDF("ticker_b", "length_b"), "ticker_b")
        .select(
            "ticker_a",
            "ticker_b",
            (col("dot") / col("length_a") / col("length_b")).alias("similarity"),
        )
        .where(col("similarity") >= min_similarity)
    )


def _plan_lsh_bands(
    ticker_count: int, min_similarity: float, recall: float
) -> tuple[np.ndarray, int]:
    """Return the bit indices of each LSH band and the maximum Hamming distance for a candidate pair.

    Band width grows with the ticker count, so that each ticker collides with about one unrelated ticker per band. The
    band count is the smallest that achieves the target recall, with 10% of the false negative budget reserved for the
    Hamming distance filter.
    """
    band_width = max(8, math.ceil(math.log2(ticker_count + 1)))
    flip_prob = math.acos(min_similarity) / math.pi
    distances = np.arange(_SIGNATURE_BITS + 1)
    distance_probs = np.array(
        [
            math.comb(_SIGNATURE_BITS, d)
            * flip_prob**d
            * (1 - flip_prob) ** (_SIGNATURE_BITS - d)
            for d in range(_SIGNATURE_BITS + 1)
        ]
    )
    band_miss_probs = 1 - (1 - distances / _SIGNATURE_BITS) ** band_width
    band_count = 1
    while distance_probs @ band_miss_probs**band_count > 0.9 * (1 - recall):
        band_count += 1
    max_hamming_distance = int(
        np.searchsorted(distance_probs.cumsum(), 1 - 0.1 * (1 - recall))
    )
    return (
        np.random.default_rng(_SEED).integers(
            _SIGNATURE_BITS, size=(band_count, band_width)
        ),
        max_hamming_distance,
    )


def _compute_signatures(periods: DataFrame, bands: np.ndarray) -> DataFrame:
    """Compute each ticker's signature, packed into 64-bit words (``signs``), and its bucket per band (``buckets``)."""

    @pandas_udf("signs array<long>, buckets array<long>")
    def build_signatures(partial_projections: pd.Series) -> pd.DataFrame:
        sign_bits = (
            np.stack(
                [
                    np.sum(list(projections), axis=0)
                    for projections in partial_projections
                ]
            )
            > 0
        )
        buckets = np.tile(np.arange(len(bands)), (len(sign_bits), 1))
        for bit_indices in bands.T:
            buckets = 2 * buckets + sign_bits[:, bit_indices]
        return pd.DataFrame(
            {
                "signs": list(np.packbits(sign_bits, axis=1).view(np.int64)),
                "buckets": list(buckets),
            }
        )

    period_projections = periods.select(
        "ticker", pandas_udf(_project, "array<float>")("times", "returns").alias("part")
    )
    ticker_projections = period_projections.groupBy("ticker").agg(
        collect_list("part").alias("parts")
    )
    return materialize(
        ticker_projections.select(
            "ticker", build_signatures("parts").alias("sketch")
        ).select("ticker", "sketch.*")
    )


def _project(times: pd.Series, returns: pd.Series) -> pd.Series:
    """Project each period's returns onto the random directions.

    A minute's coefficients are a row of Gaussian values times a row of random signs, indexed by its timestamp modulo
    two primes. All tasks therefore use the same projection without a stored matrix, and no two minutes within thirty
    years are correlated.
    """
    rng = np.random.default_rng(_SEED)
    gaussians = rng.standard_normal((4093, _SIGNATURE_BITS), np.float32)
    signs = rng.choice(np.int8([-1, 1]), (4099, _SIGNATURE_BITS))

    def project_period(timestamps: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.einsum(
            "t,ts->s",
            values.astype(np.float32),
            gaussians[timestamps % len(gaussians)] * signs[timestamps % len(signs)],
        )

    return pd.Series(map(project_period, times, returns), dtype=object)


def _find_candidate_pairs(
    signatures: DataFrame, max_hamming_distance: int
) -> DataFrame:
    bucketed = signatures.select(explode("buckets"), "ticker", "signs")
    collisions = salted_join(
        bucketed.toDF("bucket", "ticker_a", "signs_a"),
        bucketed.toDF("bucket", "ticker_b", "signs_b"),
        ["bucket"],
    )
    hamming_distance = sum(
        bit_count(col("signs_a")[word].bitwiseXOR(col("signs_b")[word]))
        for word in range(_SIGNATURE_WORDS)
    )
    candidates = collisions.where(
        (col("ticker_a") < col("ticker_b")) & (hamming_distance <= max_hamming_distance)
    )
    return candidates.select("ticker_a", "ticker_b").distinct()
