"""Nearest-neighbor search over sets, using MinHash LSH with progressively narrower bands.

Two sets with Jaccard similarity s collide on a band of w min-hashes with probability s ^ w. Wide
bands yield few candidates but almost always include the very similar ones. A query stops once any
better match would very likely have been found. Only the remaining queries move to narrower bands,
so most moderately similar pairs are never generated. See Aumüller et al., "PUFFINN:
Parameterless and Universally Fast Finding of Nearest Neighbors" (2019).
"""

from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankflow.operators.joins import salted_join, union_by_name
from rankflow.runtime import checkpoint

# Upper bound on the probability that a query misses its best match.
MISS_PROBABILITY = 0.02

_NUM_HASHES = 256
_BAND_WIDTHS = (16, 8, 4, 3, 2, 1)
_PARITY_COLUMNS = ("low_parities", "high_parities")

# The distance and row ID are packed into one decimal, because taking the min of a struct would
# require a sort-based aggregation over all pairs.
_DISTANCE_SCALE = 10**15
_ROW_ID_RANGE = Decimal(10**19)


def find_nearest_sets(
    queries: DataFrame, corpus: DataFrame, threshold: float
) -> DataFrame:
    """Return (id, match, similarity) for each query whose best match meets ``threshold``.

    Both inputs must have a unique ``id`` and a non-empty array of distinct ``tokens``. The returned
    similarity is exact. Ties between candidates are broken by the smallest id.
    """
    queries = checkpoint(_add_minhash_signatures(queries))
    corpus = checkpoint(_add_minhash_signatures(corpus.orderBy("id")))
    matches = []
    for band_width in _BAND_WIDTHS:
        band_threshold = (
            1 - MISS_PROBABILITY ** (1 / (_NUM_HASHES // band_width))
        ) ** (1 / band_width)
        is_last_pass = band_threshold <= threshold or band_width == _BAND_WIDTHS[-1]
        matches.append(
            checkpoint(
                _find_best_matches(
                    queries,
                    corpus,
                    band_width,
                    threshold if is_last_pass else band_threshold,
                )
            )
        )
        if is_last_pass:
            break
        queries = queries.join(matches[-1], "id", "left_anti")
    return union_by_name(*matches)


def _add_minhash_signatures(sets_df: DataFrame) -> DataFrame:
    """Add MinHash signatures and a row ID, ``number``, that is stable once checkpointed."""
    multipliers = (
        np.random.default_rng(0).integers(1 << 63, size=_NUM_HASHES, dtype=np.uint64)
        * 2
        + 1
    )

    @F.pandas_udf("array<int>")
    def compute_minhashes(token_hashes: pd.Series) -> pd.Series:
        offsets = np.cumsum([0, *map(len, token_hashes)])[:-1]
        tokens = np.concatenate(token_hashes.to_numpy()).view(np.uint64)
        minhashes = [
            np.minimum.reduceat(tokens * multiplier, offsets)
            for multiplier in multipliers
        ]
        return pd.Series(list(np.column_stack(minhashes).astype(np.int32)))

    # Integer hashes are much cheaper than strings to shuffle and to compare pairwise.
    hashed_df = sets_df.withColumn(
        "tokens", F.transform("tokens", lambda token: F.xxhash64(token))
    )
    signatures_df = hashed_df.withColumn("signature", compute_minhashes("tokens"))
    hash_codes = F.array_distinct(F.transform("tokens", lambda token: F.hash(token)))
    parity_cols = {
        name: _parity_bitmap_word(word_index)
        for word_index, name in enumerate(_PARITY_COLUMNS)
    }
    encoded_df = signatures_df.withColumn("codes", hash_codes).withColumns(parity_cols)
    return encoded_df.withColumn("number", F.monotonically_increasing_id())


def _parity_bitmap_word(word_index: int) -> Column:
    """Compute one 64-bit word of a bitmap in which each of a set's ``codes`` toggles one bit.

    The Hamming distance between two bitmaps is a lower bound on the number of differing codes.
    """

    def toggle_bit(bitmap: Column, code: Column) -> Column:
        in_word = (
            F.pmod(F.shiftright(code, 6), F.lit(len(_PARITY_COLUMNS))) == word_index
        )
        mask = F.call_function("shiftleft", in_word.cast("long"), code.bitwiseAND(63))
        return bitmap.bitwiseXOR(mask)

    return F.aggregate("codes", F.lit(0).cast("long"), toggle_bit)


def _assign_lsh_buckets(
    sets_df: DataFrame, band_width: int, struct_name: str
) -> DataFrame:
    """Return one row per set and band, with its LSH ``bucket`` and a struct of fields to compare."""
    band_starts = F.sequence(
        F.lit(1), F.lit(_NUM_HASHES - band_width + 1), F.lit(band_width)
    )
    bucket = F.xxhash64("start", F.slice("signature", F.col("start"), band_width))
    comparison_fields = F.struct(
        "number", F.size("codes").alias("size"), "codes", *_PARITY_COLUMNS
    )
    bands_df = sets_df.withColumn("start", F.explode(band_starts))
    return bands_df.select(bucket.alias("bucket"), comparison_fields.alias(struct_name))


def _find_candidates(
    queries: DataFrame, corpus: DataFrame, band_width: int, min_similarity: float
) -> DataFrame:
    """Find each query's nearest set among those sharing an LSH bucket, using 32-bit hash codes.

    The number of pairs grows faster than the input, so pairs are compared in the join task itself.
    """
    size_sum = F.col("own.size") + F.col("theirs.size")
    hamming_distance = sum(
        F.bit_count(F.col("own")[p].bitwiseXOR(F.col("theirs")[p]))
        for p in _PARITY_COLUMNS
    )
    jaccard_distance = 2 - size_sum / F.size(F.array_union("own.codes", "theirs.codes"))
    scaled_distance = F.floor(jaccard_distance * _DISTANCE_SCALE).cast("decimal(16)")
    min_packed_key = F.min(
        scaled_distance * F.lit(_ROW_ID_RANGE) + F.col("theirs.number")
    )
    return (
        salted_join(
            _assign_lsh_buckets(queries, band_width, "own"),
            _assign_lsh_buckets(corpus, band_width, "theirs"),
            "bucket",
        )
        .where(
            size_sum - hamming_distance
            >= min_similarity * (size_sum + hamming_distance) - 1e-9
        )
        .groupBy(F.col("own.number").alias("number"))
        .agg((min_packed_key % F.lit(_ROW_ID_RANGE)).cast("long").alias("candidate"))
    )


def _find_best_matches(
    queries: DataFrame, corpus: DataFrame, band_width: int, min_similarity: float
) -> DataFrame:
    pairs = _find_candidates(queries, corpus, band_width, min_similarity)
    candidates = corpus.selectExpr(
        "number AS candidate", "id AS match", "tokens AS other"
    )
    overlap = F.size(F.array_intersect("tokens", "other"))
    size_sum = F.size("tokens") + F.size("other")
    return (
        pairs.join(candidates, "candidate")
        .join(queries, "number")
        .where(overlap * (1 + min_similarity) >= min_similarity * size_sum - 1e-9)
        .groupBy("id")
        .agg(
            F.min(
                F.struct((-overlap / (size_sum - overlap)).alias("negated"), "match")
            ).alias("best")
        )
        .select("id", "best.match", (-F.col("best.negated")).alias("similarity"))
    )
