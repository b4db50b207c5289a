"""Benchmark contamination detection using a positional inverted index.

The index has one posting per word in the corpus and is reusable across benchmarks. It is
partitioned by document, so building it needs no shuffle and frequent words cause no partition skew.
A phrase query shifts the posting lists of its two rarest terms by their offsets and intersects
them. Only the few remaining candidate positions are intersected with the other posting lists.

Only DataFrame operations are used. Join inputs are measured, then broadcast if small and shuffled
otherwise; adaptive query execution then splits skewed terms across tasks.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    floor,
    get,
    greatest,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    zeroifnull,
)

from firstlight.llm.corpus import (
    broadcast_if_small,
    select_keyed_texts,
    read_corpus,
    sanitized_text,
    exclude_documents,
)
from firstlight.session import Stage, scratch, staged

WINDOW_WORDS = 10
SLOP = 2

_BLOCK_WORDS = 16

# A word is a sequence of ASCII letters, ASCII digits and non-ASCII characters.
_WORD = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"


def build_index(documents: DataFrame) -> DataFrame:
    """Build ``term, doc, position`` postings. Materialise them before use so ``doc`` is stable.

    ``doc`` is a compact surrogate key for each input row. Terms are lowercased (ASCII only). The
    first posting of each text also has a ``header`` with its ``doc_key``, ``doc_id`` and
    ``n_words``. A text with no words has only that posting, with a null term.
    """
    tokenized = select_keyed_texts(documents).withColumns(
        {"doc": monotonically_increasing_id(), "words": _tokenize(col("text"))}
    )
    postings = tokenized.withColumn("n_words", size("words")).select(
        "doc",
        "doc_key",
        "doc_id",
        "n_words",
        posexplode_outer("words").alias("position", "word"),
    )
    header = when(zeroifnull("position") == 0, struct("doc_key", "doc_id", "n_words"))
    term = _fold_case(col("word"))
    return postings.select(
        term.alias("term"), "doc", "position", header.alias("header")
    )


def build_benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``item_id`` and ``terms`` for each distinct sliding window of each benchmark item.

    An item shorter than the window size yields a single window, or none if it has no words.
    """
    words = transform(_tokenize(sanitized_text()), _fold_case)
    items = benchmark.select("item_id", words.alias("words"))
    last_start = greatest(size("words") - window_words, lit(0))
    return (
        items.withColumn("start", explode(sequence(lit(0), last_start)))
        .select(
            "item_id", F.slice("words", col("start") + 1, window_words).alias("terms")
        )
        .filter(size("terms") > 0)
        .distinct()
    )


def find_phrases(
    index: DataFrame, phrases: DataFrame, slop: int, stage: Stage
) -> DataFrame:
    """Search for ``phrase, terms`` rows, returning ``doc, phrase, start, length, distance``.

    A phrase matches at ``start`` if its rarest term is at its expected position and every other
    term is within ``slop`` words of its own. ``distance`` is the maximum displacement of any term:
    0 for an exact match, and greater when words were inserted, deleted or transposed.
    """
    term = posexplode("terms").alias("offset", "term")
    terms = stage(phrases.select("phrase", size("terms").alias("length"), term))
    vocabulary = broadcast_if_small(terms.select("term").distinct())
    postings = index.drop("header")
    term_counts = postings.join(vocabulary, "term", "left_semi").groupBy("term").count()
    plans = stage(
        _plan_phrase_queries(terms, term_counts.withColumnRenamed("count", "frequency"))
    )
    candidates = stage(_find_candidates(postings, plans, slop, stage))

    candidate_docs = broadcast_if_small(candidates.select("doc").distinct())
    candidate_postings = postings.join(candidate_docs, "doc", "left_semi").join(
        vocabulary, "term", "left_semi"
    )
    expected_terms = candidates.join(broadcast_if_small(terms), "phrase")
    return (
        _join_nearby_postings(
            expected_terms, col("start") + col("offset"), candidate_postings, slop
        )
        .groupBy("doc", "phrase", "start", "length", "offset")
        .agg(F.min("distance").alias("distance"))
        .groupBy("doc", "phrase", "start", "length")
        .agg(F.max("distance").alias("distance"), count("*").alias("terms_found"))
        .filter(col("terms_found") == col("length"))
        .drop("terms_found")
    )


def measure_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = SLOP,
) -> DataFrame:
    """Measure each document's overlap with a benchmark that has ``item_id`` and ``text`` columns.

    Returns ``doc_key``, ``doc_id``, ``n_words``, ``n_hit`` (words covered by an exact match of any
    window), ``items`` (ids of the exactly matched items, sorted as strings) and ``near_items``
    (the same for items with only proximity matches).

    Null and empty texts in either table have no words, and long texts are indexed without
    truncation. A window shared by several items counts for all of them, and term frequency ties
    are broken by position in the window. An item with a null id contributes to ``n_hit`` but is
    not listed. Duplicate items count once; duplicate documents and documents with null ids each
    get a row. Other columns are ignored.
    """
    with scratch(documents.sparkSession) as stage:
        index = stage(build_index(documents))
        windows = stage(build_benchmark_windows(benchmark, window_words))
        phrases_with_ids = (
            windows.select("terms")
            .distinct()
            .withColumn("phrase", monotonically_increasing_id())
        )
        phrases = stage(phrases_with_ids)
        matches = stage(find_phrases(index, phrases, slop, stage))

        is_exact = col("distance") == 0
        hit_position = explode(sequence("start", col("start") + col("length") - 1))
        hit_counts = (
            matches.filter(is_exact)
            .select("doc", hit_position.alias("position"))
            .groupBy("doc")
            .agg(count_distinct("position").alias("n_hit"))
        )
        item_id = col("item_id").cast("string")
        phrase_items = stage(windows.join(phrases, "terms").drop("terms"))
        matched_items = (
            matches.join(broadcast_if_small(phrase_items), "phrase")
            .groupBy("doc")
            .agg(
                collect_set(when(is_exact, item_id)).alias("exact"),
                collect_set(item_id).alias("any"),
            )
        )
        doc_headers = index.filter(col("header").isNotNull()).select("doc", "header.*")
        return staged(
            doc_headers.join(
                matched_items.join(hit_counts, "doc", "left"), "doc", "left"
            ).select(
                "doc_key",
                "doc_id",
                col("n_words").cast("long"),
                zeroifnull("n_hit").alias("n_hit"),
                _sorted_or_empty(col("exact")).alias("items"),
                _sorted_or_empty(array_except("any", "exact")).alias("near_items"),
            )
        )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop documents where ``measure_contamination`` finds an exact match, keeping all columns."""
    return exclude_documents(
        documents,
        measure_contamination(documents, benchmark, slop=0).filter("n_hit > 0"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contaminated word count and a hash of its matched item ids."""
    documents = read_corpus(spark, data_dir)
    return measure_contamination(
        documents, read_corpus(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        size("near_items").cast("long").alias("n_near_items"),
    )


def _plan_phrase_queries(terms: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Select each phrase's two rarest terms, skipping phrases with a term not in the corpus."""
    by_rarity = sort_array(collect_list(struct("frequency", "offset", "term")))
    rarest = col("by_rarity")[0]
    second_rarest = coalesce(get("by_rarity", 1), rarest)
    return (
        terms.join(frequencies, "term")
        .groupBy("phrase", "length")
        .agg(by_rarity.alias("by_rarity"))
        .filter(size("by_rarity") == col("length"))
        .select(
            "phrase",
            rarest["offset"].alias("offset"),
            rarest["term"].alias("rarest"),
            second_rarest["term"].alias("term"),
            (second_rarest["offset"] - rarest["offset"]).alias("gap"),
        )
    )


def _find_candidates(
    postings: DataFrame, plans: DataFrame, slop: int, stage: Stage
) -> DataFrame:
    """Find phrase starts where the two rarest terms have the expected gap, within ``slop``.

    Overlapping windows usually share their two rarest terms, so probes are deduplicated first.
    """
    probe_keys = ["rarest", "term", "gap"]
    probe_terms = plans.select(
        explode(array("rarest", "term")).alias("term")
    ).distinct()
    probe_postings = stage(
        postings.join(broadcast_if_small(probe_terms), "term", "left_semi")
    )
    anchors = probe_postings.withColumnsRenamed(
        {"term": "rarest", "position": "anchor"}
    )
    probes = anchors.join(
        broadcast_if_small(plans.select(probe_keys).distinct()), "rarest"
    )
    return (
        _join_nearby_postings(probes, col("anchor") + col("gap"), probe_postings, slop)
        .join(broadcast_if_small(plans), probe_keys)
        .select("doc", "phrase", (col("anchor") - col("offset")).alias("start"))
        .distinct()
    )


def _join_nearby_postings(
    probes: DataFrame, expected_position: Column, postings: DataFrame, slop: int
) -> DataFrame:
    """Join on ``doc`` and ``term`` to the postings within ``slop`` words of ``expected_position``.

    Adding a position block to the join key keeps this linear even if a text repeats a single word.
    """

    def to_block(position: Column) -> Column:
        return floor(position / _BLOCK_WORDS)

    blocks = explode(
        sequence(to_block(expected_position - slop), to_block(expected_position + slop))
    )
    return (
        probes.withColumn("block", blocks)
        .join(
            postings.withColumn("block", to_block(col("position"))),
            ["doc", "term", "block"],
        )
        .withColumn("distance", F.abs(col("position") - expected_position))
        .filter(col("distance") <= slop)
    )


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD), 0)


def _fold_case(word: Column) -> Column:
    """Lowercase ASCII letters only. Use ``lower`` where safe, as ``translate`` is much slower."""
    lowered = lower(word)
    can_use_lower = (octet_length(word) == length(word)) | (lowered == word)
    return when(can_use_lower, lowered).otherwise(
        translate(word, string.ascii_uppercase, string.ascii_lowercase)
    )


def _sorted_or_empty(items: Column) -> Column:
    return sort_array(coalesce(items, array()))
