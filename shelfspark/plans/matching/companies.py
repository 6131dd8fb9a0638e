"""Resolve supplier and vendor name variants to one canonical name per company.

Spellings that differ only in case, accents, punctuation or legal form are *restyled* variants of
one normalized name (``core``). A normalized name may also be a *misspelled* or *shortened* variant
of a more frequent one. Each candidate match is scored by the barcodes that the two names share, and
the best is selected. This keeps distinct companies separate when their names differ by one letter,
and determines which of them a third spelling refers to.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    left,
    length,
    levenshtein,
    lit,
    lower,
    min_by,
    posexplode,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    substr,
    translate,
    trim,
    when,
    xxhash64,
)

from shelfspark.functions.barcodes import product_key
from shelfspark.functions.text import WORD_PATTERN, is_blank, null_if_empty
from shelfspark.operators.graphs import follow_links
from shelfspark.operators.groups import first_per_group
from shelfspark.operators.joins import (
    flag_keys_in,
    lookup,
    tiled_join,
    with_keys_in,
    without_keys_in,
)
from shelfspark.sources.storage import checkpoint

# Name suffixes that indicate a company's legal form.
LEGAL_FORMS = (
    "co",
    "company",
    "corp",
    "corporation",
    "inc",
    "incorporated",
    "limited",
    "llc",
    "ltd",
    "ltee",
)
# Accented Latin letters and their ASCII equivalents.
ACCENTED_LETTERS = "àáâãäåçèéêëìíîïñòóôõöøùúûüýÿ"
PLAIN_LETTERS = "aaaaaaceeeeiiiinoooooouuuuyy"

# A variant matches a candidate that shares most of its barcodes. If the overlap is inconclusive,
# fall back to spelling, provided that the candidate is at least this many times as frequent,
MIN_USE_RATIO = 3
# shares at least this fraction of the variant's barcodes (with add-one smoothing),
MIN_SHARED_BARCODES = 1 / 3
# and, for typos, the name is at least this long. In shorter names, a single edit is significant.
MIN_TYPO_LENGTH = 6


class _Resolution(NamedTuple):
    names: DataFrame
    candidates: DataFrame
    ranges: DataFrame


def normalize_company_name(column: str) -> Column:
    """Lowercase a company name and strip accents, punctuation and legal suffixes."""
    unaccented = translate(lower(column), ACCENTED_LETTERS, PLAIN_LETTERS)
    cleaned = regexp_replace(
        regexp_replace(unaccented, r"['’\p{Mn}]", ""), "&", " and "
    )
    alphanumeric = trim(regexp_replace(cleaned, r"[^\p{L}\p{M}\p{Nd}]+", " "))
    normalized = regexp_replace(
        alphanumeric, rf"(?: (?:and )?(?:{'|'.join(LEGAL_FORMS)}))+\z", ""
    )
    return coalesce(null_if_empty(normalized), trim(column))


def resolve_companies(inventory: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return each non-blank supplier or vendor ``name`` with its ``company`` and usage counts.

    ``company`` is the most frequent spelling of the resolved normalized name. ``relation``
    describes how ``name`` relates to it: 'same', 'restyled', 'misspelled' or 'shortened'.
    """
    mentions = _extract_mentions(inventory, "supplier", "inventory").union(
        _extract_mentions(quotes, "vendor", "quote")
    )
    names = _resolve(mentions).names
    return names.select(
        "name", "company", "relation", "n_inventory_rows", "n_quote_lines"
    )


def resolve_invoices(invoice_lines: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return each invoice's raw ``supplier``, resolved ``company``, ``n_lines`` and ``amount``.

    A misspelled or shortened name may refer to different companies on different invoices, so each
    invoice resolves to the candidate that shares the most barcodes with it, falling back to the
    default company for that spelling. A name without a letter or digit has no company.
    """
    invoice_mentions = _extract_mentions(invoice_lines, "supplier", "invoice")
    names, candidates, name_barcodes = _resolve(
        invoice_mentions.union(_extract_mentions(inventory, "supplier", "inventory"))
    )
    invoice_key = ["invoice_id", "core"]
    supplier_lookup = (
        names.filter(col("name").rlike(WORD_PATTERN))
        .select("name", "core")
        .toDF("supplier", "core")
    )
    lines = lookup(invoice_lines, supplier_lookup, ["supplier"])

    variants = names.filter(col("relation").isin("misspelled", "shortened"))
    barcodes = lines.select(
        *invoice_key, product_key("upc").alias("barcode")
    ).distinct()
    candidate_barcodes = tiled_join(
        barcodes, with_keys_in(candidates, variants, ["core"]), ["core"]
    )
    shared_barcodes = with_keys_in(
        candidate_barcodes,
        name_barcodes.toDF("target", "barcode"),
        ["target", "barcode"],
    )
    overlap_counts = shared_barcodes.groupBy(
        *invoice_key, "target", "target_uses"
    ).count()
    best_matches = first_per_group(
        overlap_counts, invoice_key, [desc("count"), desc("target_uses"), "target"]
    )

    invoices = lines.groupBy(*invoice_key, "supplier").agg(
        count("*").alias("n_lines"), F.sum(col("units") * col("cost")).alias("amount")
    )
    resolved = invoices.join(best_matches, invoice_key, "left").withColumn(
        "core", coalesce("target", "core")
    )
    with_company = lookup(
        resolved, names.select("core", "company").distinct(), ["core"]
    )
    return with_company.select("invoice_id", "supplier", "company", "n_lines", "amount")


def _resolve(mentions: DataFrame) -> _Resolution:
    spellings = checkpoint(
        mentions.groupBy("name")
        .agg(
            count_if(col("origin") == "inventory").alias("n_inventory_rows"),
            count_if(col("origin") == "quote").alias("n_quote_lines"),
            count("*").alias("uses"),
        )
        .withColumn("core", normalize_company_name("name"))
    )
    normalized_names = checkpoint(
        spellings.groupBy("core").agg(
            F.sum("uses").alias("uses"),
            trim(min_by("name", struct(-col("uses"), "name"))).alias("company"),
        )
    )
    candidates = checkpoint(
        _find_misspellings(normalized_names).unionByName(
            _find_prefix_matches(normalized_names)
        )
    )
    name_barcodes = _get_barcodes_by_name(mentions, spellings)
    variants = checkpoint(
        _select_best_targets(_score_candidates(candidates, name_barcodes))
    )

    roots = follow_links(variants.select(col("core").alias("node"), "target"))
    resolved = variants.join(roots.withColumnRenamed("node", "core"), "core")
    with_root = lookup(spellings, resolved, ["core"]).withColumn(
        "root", coalesce("end", "core")
    )
    names = lookup(
        with_root,
        normalized_names.select("core", "company").toDF("root", "company"),
        ["root"],
    )
    default_relation = when(col("name") == col("company"), "same").otherwise("restyled")
    relation = coalesce("relation", default_relation)
    return _Resolution(
        checkpoint(names.withColumn("relation", relation)), candidates, name_barcodes
    )


def standardize_company_names(
    df: DataFrame, column: str, companies: DataFrame
) -> DataFrame:
    """Replace the names in ``column`` with their canonical names from ``resolve_companies``."""
    with_company = lookup(
        df, companies.select("name", "company").toDF(column, "_company"), [column]
    )
    return with_company.withColumn(column, coalesce("_company", column)).drop(
        "_company"
    )


def _extract_mentions(df: DataFrame, column: str, origin: str) -> DataFrame:
    mentions = df.select(column, "upc", lit(origin)).toDF("name", "upc", "origin")
    return mentions.filter(~is_blank("name"))


def _find_misspellings(normalized_names: DataFrame) -> DataFrame:
    """Pair each normalized name with every more frequent ``target`` that is one typo away.

    Such names are equal after deleting at most one character from each, so these deletion variants
    serve as blocking keys (symmetric delete). Names with different digits are never paired.
    """
    core = col("core")
    target = col("target")
    delete_index = col("cut")
    blocking_key = xxhash64(
        concat(left(core, delete_index), substr(core, delete_index + 2)), "digits"
    )
    # Each name explodes to one row per character, so carry its hash instead of the full text.
    hashed_names = normalized_names.select(xxhash64(core).alias("id"), "core", "uses")
    blocking_index = checkpoint(
        hashed_names.withColumn("digits", xxhash64(regexp_replace(core, r"\P{Nd}", "")))
        .withColumn("cut", explode(sequence(lit(0), length(core))))
        .select(blocking_key.alias("remnant"), "id", "uses")
        .distinct()
    )
    candidate_pairs = (
        tiled_join(
            blocking_index,
            blocking_index.toDF("remnant", "target_id", "target_uses"),
            ["remnant"],
        )
        .filter(col("target_uses") > col("uses"))
        .select("id", "target_id")
        .distinct()
        .transform(lookup, hashed_names, ["id"])
        .transform(
            lookup,
            hashed_names.toDF("target_id", "target", "target_uses"),
            ["target_id"],
        )
    )
    is_anagram = sort_array(split(core, "")) == sort_array(split(target, ""))
    is_typo = (levenshtein(core, target, 1) == 1) | is_anagram
    return _as_candidates(candidate_pairs.filter(is_typo), "misspelled")


def _find_prefix_matches(normalized_names: DataFrame) -> DataFrame:
    """Pair each normalized name with every more frequent ``target`` that starts with its tokens."""
    tokens = split("target", " ")
    n_leading = col("n_leading")
    prefixes = (
        normalized_names.select(
            col("core").alias("target"), col("uses").alias("target_uses")
        )
        .select("*", posexplode(tokens).alias("n_leading", "token"))
        .filter(n_leading > 0)
        .withColumn("core", array_join(F.slice(tokens, 1, n_leading), " "))
    )
    matches = lookup(prefixes, normalized_names, ["core"], "inner").filter(
        col("target_uses") > col("uses")
    )
    return _as_candidates(matches, "shortened")


def _as_candidates(pairs: DataFrame, relation: str) -> DataFrame:
    return pairs.select(
        "core", "uses", "target", "target_uses", lit(relation).alias("relation")
    )


def _get_barcodes_by_name(mentions: DataFrame, spellings: DataFrame) -> DataFrame:
    """Return the distinct pairs of normalized name and ``barcode``."""
    normalized_mentions = lookup(
        mentions.select("name", "upc").distinct(), spellings, ["name"], "inner"
    )
    barcodes = normalized_mentions.select("core", product_key("upc").alias("barcode"))
    return checkpoint(barcodes.dropna().distinct())


def _score_candidates(candidates: DataFrame, name_barcodes: DataFrame) -> DataFrame:
    """Count each pair's shared barcodes (``n_shared``) and keep pairs that meet the thresholds."""
    pair_key = ["core", "target"]
    barcode_counts = name_barcodes.groupBy("core").agg(count("*").alias("n_barcodes"))
    with_counts = lookup(candidates, barcode_counts, ["core"])
    with_counts = lookup(
        with_counts, barcode_counts.toDF("target", "n_theirs"), ["target"]
    )
    with_counts = checkpoint(with_counts.fillna(0, ["n_barcodes", "n_theirs"]))

    # For each pair, probe the larger barcode set with the smaller one.
    is_smaller = col("n_barcodes") <= col("n_theirs")
    smaller = when(is_smaller, col("core")).otherwise(col("target"))
    larger = when(is_smaller, col("target")).otherwise(col("core"))
    join_sides = with_counts.select(
        *pair_key, smaller.alias("smaller"), larger.alias("larger")
    )
    probe_barcodes = lookup(
        name_barcodes.toDF("smaller", "barcode"), join_sides, ["smaller"], "inner"
    )
    shared_barcodes = with_keys_in(
        probe_barcodes, name_barcodes.toDF("larger", "barcode"), ["larger", "barcode"]
    )
    overlap_counts = shared_barcodes.groupBy(*pair_key).agg(
        count("*").alias("n_shared")
    )

    n_shared = col("n_shared")
    n_barcodes = col("n_barcodes")
    is_spelling_match = (
        (col("target_uses") >= MIN_USE_RATIO * col("uses"))
        & ((n_shared + 1) / (n_barcodes + 1) >= MIN_SHARED_BARCODES)
        & ((col("relation") == "shortened") | (length("core") >= MIN_TYPO_LENGTH))
    )
    scored = with_counts.join(overlap_counts, pair_key, "left").fillna(0, ["n_shared"])
    return checkpoint(scored.filter((2 * n_shared > n_barcodes) | is_spelling_match))


def _select_best_targets(candidates: DataFrame) -> DataFrame:
    """Select each variant's ``target`` by most shared barcodes, breaking ties by frequency.

    If a name is a prefix of several company names, prefix matches require a shared barcode.
    """
    is_typo = col("relation") == "misspelled"
    typos = candidates.filter(is_typo).select(col("core").alias("target"))
    prefix_matches = without_keys_in(candidates.filter(~is_typo), typos, ["target"])
    ambiguous = prefix_matches.groupBy("core").count().filter(col("count") > 1)
    flagged = flag_keys_in(candidates, ambiguous, ["core"], "ambiguous")
    eligible = flagged.filter(is_typo | ~col("ambiguous") | (col("n_shared") > 0))
    best_matches = first_per_group(
        eligible, ["core"], [desc("n_shared"), desc("target_uses"), "target"]
    )
    return best_matches.select("core", "target", "relation")
