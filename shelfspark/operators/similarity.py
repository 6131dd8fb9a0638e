"""Text similarity joins that avoid an all-pairs comparison.

Texts are scored by the Jaccard similarity of their word sets. Inputs have a unique ``id`` and
``words``, an array without duplicates. Nothing is sampled, capped or truncated.

*Short* texts, which include nearly all product names, are indexed by every word subset large enough
to reach the threshold. Texts that join on a subset are therefore already known to be similar,
regardless of word frequency.

*Long* texts have too many subsets, so they use MinHash locality-sensitive hashing (LSH) instead.
Each band is a multi-word key that dissimilar texts rarely share, even with a small vocabulary. LSH
handles every pair in which either text is long. Recall is ``LONG_TEXT_RECALL`` at the threshold and
approaches 1 above it. Every candidate pair is scored exactly.

Subsets and bands are never broadcast: Spark estimates them at the size of the source texts, but
they can have hundreds of times as many rows.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    bit_count,
    bit_get,
    ceil,
    col,
    desc,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    sort_array,
    transform,
    when,
    xxhash64,
)

from shelfspark.operators.groups import first_per_group
from shelfspark.operators.joins import (
    copartitioned_join,
    lookup,
    tiled_join,
    without_keys_in,
)
from shelfspark.operators.sieves import might_be_in
from shelfspark.sources.storage import checkpoint

SHORT_TEXT_WORDS = 10
LONG_TEXT_RECALL = 0.999

_HASHES_PER_TEXT = 450


def find_similar_pairs(
    texts: DataFrame, threshold: float, within: Sequence[str] = ()
) -> DataFrame:
    """Find all text pairs that match on the ``within`` columns and meet the similarity threshold.

    Returns their ids as ``a`` and ``b``, the lower first, and their ``similarity``. Texts are
    deduplicated by word set before the search and expanded back to id pairs at the end.
    """
    _as_fraction(threshold)
    dedup_keys = [*within, "words", "size"]
    texts = checkpoint(_add_word_count(texts).dropna(subset=dedup_keys))
    distinct_texts = checkpoint(
        texts.groupBy(*dedup_keys).agg(F.min("id").alias("id"), F.count("*").alias("n"))
    )
    duplicate_groups = distinct_texts.filter(col("n") > 1)
    exact_matches = duplicate_groups.select(
        "id", col("id").alias("other"), lit(1.0).alias("similarity")
    )
    pairs = _find_similar_distinct_texts(distinct_texts, threshold, within).unionByName(
        exact_matches
    )

    representatives = duplicate_groups.select(*dedup_keys, col("id").alias("first"))
    members = checkpoint(
        lookup(texts, representatives, dedup_keys, "inner").select("first", "id")
    )
    pairs = _expand_pairs_to_members(
        _expand_pairs_to_members(pairs, "id", members, "a"), "other", members, "b"
    )
    is_canonical_pair = (col("id") != col("other")) | (col("a") < col("b"))
    return pairs.filter(is_canonical_pair).select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b"), "similarity"
    )


def _expand_pairs_to_members(
    pairs: DataFrame, id_col: str, members: DataFrame, name: str
) -> DataFrame:
    """Expand each pair to one row per text with the same word set as the text in ``id_col``."""
    pairs = checkpoint(pairs)
    members = members.toDF(id_col, name)
    singleton_pairs = without_keys_in(pairs, members, [id_col]).withColumn(
        name, col(id_col)
    )
    return singleton_pairs.unionByName(tiled_join(pairs, members, [id_col]))


def _find_similar_distinct_texts(
    texts: DataFrame, threshold: float, within: Sequence[str]
) -> DataFrame:
    min_similarity = _as_fraction(threshold)
    size = col("size")
    other_size = col("other_size")

    # The other text's size is part of the join key because it determines the required overlap.
    max_other_size = least(_max_match_size(min_similarity), lit(SHORT_TEXT_WORDS))
    queries = _filter_short_texts(texts).withColumn(
        "other_size", explode(sequence(size, max_other_size))
    )
    min_overlap = _ceil_fraction_of(
        min_similarity / (1 + min_similarity), size + other_size
    )
    keys = [*within, "other_size", "subset"]
    short_pairs = tiled_join(
        _explode_word_subsets(queries, min_overlap, min_overlap).select(
            *keys, "id", "size"
        ),
        _alias_as_other(
            _explode_word_subsets(
                _filter_short_texts(texts),
                _ceil_fraction_of(min_similarity, size),
                size,
            ),
            *within,
            "subset",
        ),
        keys,
    )

    candidates = short_pairs.select("id", "size", "other", "other_size").unionByName(
        _find_long_text_candidates(texts, texts, min_similarity, within)
    )
    is_canonical_pair = (size < other_size) | (
        (size == other_size) & (col("id") < col("other"))
    )
    return _measured(
        candidates.filter(is_canonical_pair), texts, texts, threshold
    ).drop("words")


def find_best_matches(
    texts: DataFrame, catalogue: DataFrame, threshold: float
) -> DataFrame:
    """Find the most similar catalogue entry for each text, if any meets the threshold.

    Returns the text's ``id``, the entry's id as ``other``, and their ``similarity``. Ties go to the
    lowest id. Texts are deduplicated by word set before the search.
    """
    texts = _add_word_count(texts)
    distinct_texts = checkpoint(first_per_group(texts, ["words"], ["id"]))
    distinct_entries = checkpoint(
        first_per_group(_add_word_count(catalogue), ["words"], ["id"])
    )
    matches = _find_best_catalogue_entries(
        distinct_texts, distinct_entries, threshold
    ).select("words", "other", "similarity")
    return lookup(texts, matches, ["words"], "inner").select(
        "id", "other", "similarity"
    )


def _find_best_catalogue_entries(
    texts: DataFrame, catalogue: DataFrame, threshold: float
) -> DataFrame:
    """Find each text's best match, indexing only the shortest catalogue entry per subset.

    Only that entry can be the best match for its subset, so the cost for short texts stays linear
    in the input size.
    """
    min_similarity = _as_fraction(threshold)
    size, n_shared = col("size"), col("n_shared")

    query_subsets = _explode_word_subsets(
        _filter_short_texts(texts), _ceil_fraction_of(min_similarity, size), size
    ).drop("words")
    index_subsets = _alias_as_other(
        _explode_word_subsets(
            _filter_short_texts(catalogue),
            _ceil_fraction_of(min_similarity, size),
            size,
        ),
        "subset",
    )
    candidate_subsets = index_subsets.filter(might_be_in(query_subsets, ["subset"]))
    shortest_entries = first_per_group(
        candidate_subsets, ["subset"], ["other_size", "other"]
    )
    subset_matches = copartitioned_join(
        shortest_entries, query_subsets.select("subset").distinct(), ["subset"]
    ).hint("merge")
    similarity_lower_bound = n_shared / (size + col("other_size") - n_shared)
    best_short_matches = first_per_group(
        lookup(query_subsets, subset_matches, ["subset"], "inner"),
        ["id"],
        [similarity_lower_bound.desc(), "other"],
    )

    candidates = best_short_matches.select(
        "id", "size", "other", "other_size"
    ).unionByName(_find_long_text_candidates(texts, catalogue, min_similarity, ()))
    scored = _measured(candidates, texts, catalogue, threshold)
    return first_per_group(scored, ["id"], [desc("similarity"), "other"])


def _as_fraction(threshold: float) -> Fraction:
    if not 0.001 <= threshold <= 1:
        raise ValueError("A similarity threshold lies between 0.001 and 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def _ceil_fraction_of(fraction: Fraction, count: Column) -> Column:
    return ceil(count.cast("long") * fraction.numerator / fraction.denominator).cast(
        "int"
    )


def _max_match_size(min_similarity: Fraction) -> Column:
    return floor(
        col("size").cast("long") * min_similarity.denominator / min_similarity.numerator
    ).cast("int")


def _add_word_count(texts: DataFrame) -> DataFrame:
    with_counts = texts.withColumns(
        {"words": sort_array("words"), "size": F.size("words")}
    )
    return with_counts.filter(col("size") > 0)


def _filter_short_texts(texts: DataFrame) -> DataFrame:
    return texts.filter(col("size") <= SHORT_TEXT_WORDS)


def _alias_as_other(texts: DataFrame, *keys: str) -> DataFrame:
    return texts.select(
        *keys, col("id").alias("other"), col("size").alias("other_size")
    )


def _evaluate_once(value: Column) -> Column:
    """Wrap an expression so Spark does not recompute it for each use in a downstream filter."""
    return explode(array(value))


def _explode_word_subsets(
    texts: DataFrame, min_size: Column, max_size: Column
) -> DataFrame:
    """Return one row per subset of ``n_shared`` words, hashed to 64 bits as ``subset``."""
    bitmasks = sequence(lit(1), F.pow(2, "size").cast("int") - 1)
    selected_hashes = [
        when(bit_get("choice", lit(index)) == 1, get("hashes", index)).otherwise(0)
        for index in range(SHORT_TEXT_WORDS)
    ]
    return (
        texts.withColumn("hashes", transform("words", lambda word: xxhash64(word)))
        .withColumn("choice", explode(bitmasks))
        .withColumn("n_shared", bit_count("choice"))
        .filter(col("n_shared").between(min_size, max_size))
        .withColumn(
            "subset",
            _evaluate_once(reduce(lambda a, b: a.bitwiseXOR(b), selected_hashes)),
        )
        .drop("hashes", "choice")
    )


def _choose_lsh_params(threshold: float) -> tuple[int, int]:
    """Return the count and length of the longest bands that meet recall within the hash budget."""
    for band_length in range(SHORT_TEXT_WORDS, 0, -1):
        collision_prob = min(threshold**band_length, LONG_TEXT_RECALL)
        n_bands = math.ceil(math.log1p(-LONG_TEXT_RECALL) / math.log1p(-collision_prob))
        if n_bands * band_length <= _HASHES_PER_TEXT:
            break
    return n_bands, band_length


def _explode_lsh_bands(
    texts: DataFrame, min_similarity: Fraction, within: Sequence[str]
) -> DataFrame:
    """Return one row per text and MinHash LSH ``band``."""
    n_bands, band_length = _choose_lsh_params(float(min_similarity))
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def minhash(row_index: int) -> Column:
        seed = col("seed") + row_index
        return array_min(
            transform("hashes", lambda word_hash: xxhash64(word_hash + seed))
        )

    return (
        texts.repartition(n_partitions, "id")
        .withColumn(
            "hashes", transform("words", lambda word: shiftright(xxhash64(word), 1))
        )
        .withColumn(
            "seed", explode(lit(list(range(0, n_bands * band_length, band_length))))
        )
        .select(
            *within,
            _evaluate_once(xxhash64(*map(minhash, range(band_length)))).alias("band"),
            "id",
            "size",
        )
    )


def _find_long_text_candidates(
    texts: DataFrame, others: DataFrame, min_similarity: Fraction, within: Sequence[str]
) -> DataFrame:
    """Find pairs that share a band and include a long text. In a self-join, ``other`` is long."""
    keys = [*within, "band"]

    def build_long_text_bands(df: DataFrame) -> DataFrame:
        return checkpoint(
            _explode_lsh_bands(
                df.filter(col("size") > SHORT_TEXT_WORDS), min_similarity, within
            )
        )

    def build_short_text_bands(df: DataFrame, long_text_bands: DataFrame) -> DataFrame:
        min_size = long_text_bands.agg(
            _ceil_fraction_of(min_similarity, F.min("size"))
        ).first()[0]
        if min_size is None or min_size > SHORT_TEXT_WORDS:
            return _explode_lsh_bands(df, min_similarity, within).limit(0)
        bands = _explode_lsh_bands(
            _filter_short_texts(df).filter(col("size") >= min_size),
            min_similarity,
            within,
        )
        return checkpoint(bands.filter(might_be_in(long_text_bands, keys)))

    def join_on_bands(left: DataFrame, right: DataFrame) -> DataFrame:
        return tiled_join(left, _alias_as_other(right, *keys), keys)

    query_bands = build_long_text_bands(texts)
    index_bands = query_bands if others is texts else build_long_text_bands(others)
    collisions = join_on_bands(
        query_bands.unionByName(build_short_text_bands(texts, index_bands)), index_bands
    )
    if others is not texts:
        collisions = collisions.unionByName(
            join_on_bands(query_bands, build_short_text_bands(others, query_bands))
        )
    shorter_size, longer_size = (
        func("size", "other_size") for func in (least, greatest)
    )
    candidates = collisions.filter(
        shorter_size >= _ceil_fraction_of(min_similarity, longer_size)
    )
    return candidates.select("id", "size", "other", "other_size")


def _measured(
    candidates: DataFrame, texts: DataFrame, others: DataFrame, threshold: float
) -> DataFrame:
    pairs = lookup(
        candidates.select("id", "other").distinct(), texts.select("id", "words"), ["id"]
    )
    pairs = lookup(
        pairs, others.select("id", "words").toDF("other", "other_words"), ["other"]
    )
    n_shared = F.size(array_intersect("words", "other_words"))
    similarity = n_shared / (F.size("words") + F.size("other_words") - n_shared)
    scored = pairs.select("id", "words", "other", similarity.alias("similarity"))
    return scored.filter(col("similarity") >= threshold)
