"""Detect the license that applies to each file in a directory tree.

Passages are matched against templates by the cosine similarity of their TF-IDF vectors over
unigrams and bigrams. The vectors are stored as sparse rows, so dot products are computed with a
join on the term; a prefilter drops only passages that provably cannot match. A file without its own
notice inherits from the license file in its nearest ancestor directory, found by joining each
directory's ancestors with the directories that contain a license file.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    get,
    greatest,
    inline,
    lit,
    log,
    lower,
    max_by,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
)

from firstlight.llm.batches import Columns, map_texts
from firstlight.llm.corpus import broadcast_if_small, digest, sanitized_text
from firstlight.llm.expressions import let
from firstlight.llm.license_passages import PassagePrefilter, TemplateVectors
from firstlight.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from firstlight.operators.skew import salted_join
from firstlight.session import scratch, staged

MIN_COSINE = 0.6
UNKNOWN = "Unknown"

_LICENSE_FILE = r"(?i)^(?:(?:un)?licen[cs]e|copying)(?:[-._].*)?$"
_WORD = r"[\p{L}\p{N}]+"


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_cosine: float = MIN_COSINE,
) -> DataFrame:
    """Resolve the license of each row in ``files`` (``doc_id``, ``path`` and ``text``).

    Returns ``doc_id``, ``path``, ``license``, ``cosine``, ``evidence`` and ``evidence_path`` (the
    file that declares the license). ``evidence`` is "license_file" or "header" for a file's own
    notice, which may appear anywhere in its text, and "inherited" otherwise. Without evidence, the
    last four columns are null. A license file that matches no template resolves to ``UNKNOWN``, as
    do the files that inherit from it.

    Any named license takes precedence over "all rights reserved", which often appears before one.
    Matches are then ranked by the amount of supporting text, with ties broken by license name.
    Null and empty texts have no notice but still inherit, and long texts are not truncated. A file
    with a null path does not inherit. Duplicate rows and null ids are preserved. Other columns are
    ignored.
    """
    path_parts = array_remove(split("path", "/"), "")
    is_license_file = coalesce(
        try_element_at(path_parts, lit(-1)).rlike(_LICENSE_FILE), lit(False)
    )
    texts = files.select(
        "doc_id", "path", is_license_file.alias("is_license_file"), sanitized_text()
    )
    with scratch(files.sparkSession) as stage:
        indexed_files = stage(
            _with_candidate_passages(
                texts, PassagePrefilter(templates, min_cosine)
            ).select(
                monotonically_increasing_id().alias("file"),
                "doc_id",
                "path",
                F.slice(path_parts, 1, greatest(size(path_parts) - 1, lit(0))).alias(
                    "directory"
                ),
                "is_license_file",
                "passages",
            )
        )
        passages = indexed_files.select("file", inline("passages"))
        passages = passages.withColumn(
            "passage", digest(concat_ws(":", "is_window", "text"))
        )
        matches = stage(
            match_templates(passages.drop("file").distinct(), templates, min_cosine)
        )
        best_matches = (
            salted_join(passages.select("file", "passage"), matches, ["passage"])
            .groupBy("file")
            .agg(F.min("match").alias("match"))
        )
        scanned = stage(
            indexed_files.drop("passages").join(best_matches, "file", "left")
        )
        resolved = salted_join(
            scanned, stage(_inherited(scanned)), ["directory"], "left"
        )

        has_own_notice = col("is_license_file") | col("match").isNotNull()
        source = when(has_own_notice, _license_declaration()).otherwise(
            col("inherited")
        )
        evidence = (
            when(col("is_license_file"), "license_file")
            .when(has_own_notice, "header")
            .when(col("inherited").isNotNull(), "inherited")
        )
        license_name = coalesce(
            source["match"]["license"], when(source.isNotNull(), UNKNOWN)
        )
        return staged(
            resolved.select(
                "doc_id",
                "path",
                license_name.alias("license"),
                source["match"]["cosine"].alias("cosine"),
                evidence.alias("evidence"),
                source["path"].alias("evidence_path"),
            )
        )


def match_templates(
    passages: DataFrame, templates: Sequence[tuple[str, str]], min_cosine: float
) -> DataFrame:
    """Return the best ``match`` for each ``passage`` whose ``text`` reaches ``min_cosine``.

    A term's weight is 1 + ln(count) times its smoothed IDF across licenses, so terms that
    distinguish licenses count most. Sharing only numbers, such as the heading "2.1", is not a
    match. A passage whose optional ``is_window`` column is true is compared only with templates
    of a similar word count. The ``match`` structs sort from best to worst.
    """
    is_window = col("is_window") if "is_window" in passages.columns else lit(False)
    window_words = when(is_window, regexp_count("text", lit(_WORD)))
    term_idf, postings, unseen_idf = _build_template_index(
        passages.sparkSession, templates
    )
    weight = (1 + log("count")) * coalesce("rarity", lit(unseen_idf))
    vectors = (
        passages.withColumn("window", window_words)
        .repartition("passage")
        .select("passage", "window", explode(_extract_terms(col("text"))).alias("term"))
        .groupBy("passage", "window", "term")
        .count()
        .join(broadcast_if_small(term_idf), "term", "left")
        .select("passage", "window", "term", weight.alias("weight"))
    )
    norms = vectors.groupBy("passage").agg(
        sqrt(F.sum(col("weight") ** 2)).alias("length")
    )
    cosine = F.round(col("product") / col("length") / col("template_length"), 9)
    match = struct(
        (col("license") == ALL_RIGHTS_RESERVED).alias("is_fallback"),
        F.round(-(cosine**2) * col("template_length"), 6).alias("weakness"),
        "license",
        cosine.alias("cosine"),
    )
    return (
        vectors.join(broadcast_if_small(postings), "term")
        .filter("window IS NULL OR window BETWEEN least_words AND most_words")
        .groupBy("passage", "template", "license", "template_length")
        .agg(
            F.sum(col("weight") * col("template_weight")).alias("product"),
            bool_or("has_letter").alias("shares_a_word"),
        )
        .join(norms, "passage")
        .filter(col("shares_a_word") & (cosine >= min_cosine))
        .groupBy("passage")
        .agg(F.min(struct(-cosine, match.alias("match"))).alias("nearest"))
        .select("passage", "nearest.match")
    )


def _build_template_index(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> tuple[DataFrame, DataFrame, float]:
    """Return the IDF table, an inverted index of template weights, and the IDF of unseen terms."""
    vectors = TemplateVectors(templates)
    postings = []
    for template_id, weights in enumerate(vectors.weights):
        metadata = {
            "template": template_id,
            "license": vectors.licenses[template_id],
            "template_length": vectors.lengths[template_id],
            "least_words": vectors.least_words[template_id],
            "most_words": vectors.most_words[template_id],
        }
        postings += [
            metadata
            | {"term": t, "template_weight": w, "has_letter": any(map(str.isalpha, t))}
            for t, w in weights.items()
        ]
    terms = list(vectors.uses)
    idf_table = pa.table({"term": terms, "rarity": list(map(vectors.rarity, terms))})
    tables = map(spark.createDataFrame, (idf_table, pa.Table.from_pylist(postings)))
    return *tables, vectors.rarity(None)


def _extract_terms(text: Column) -> Column:
    def append_bigrams(words: Column) -> Column:
        bigrams = transform(
            words, lambda word, i: concat(word, lit(" "), get(words, i + 1))
        )
        return concat(words, array_compact(bigrams))

    return let(regexp_extract_all(lower(text), lit(_WORD), 0), append_bigrams)


def _with_candidate_passages(
    texts: DataFrame, prefilter: PassagePrefilter
) -> DataFrame:
    """Replace each file's ``text`` with the ``passages`` that may match a template."""
    passthrough = texts.drop("text").schema

    def extract_passages(batch: pa.RecordBatch) -> Columns:
        passages = map(
            prefilter.passages,
            batch["text"].to_pylist(),
            batch["is_license_file"].to_pylist(),
        )
        return {name: batch[name] for name in passthrough.names} | {
            "passages": list(passages)
        }

    schema = f"{passthrough.toDDL()}, passages ARRAY<STRUCT<text: STRING, is_window: BOOLEAN>>"
    return map_texts(texts, extract_passages, schema)


def _license_declaration() -> Column:
    """Build a file's license declaration as a struct that sorts the best declaration first."""
    return struct(col("match").isNull().alias("is_unknown"), "match", "path")


def _inherited(scanned: DataFrame) -> DataFrame:
    """Return the declaration of the nearest license file in or above each directory."""
    declarations = (
        scanned.filter("is_license_file")
        .groupBy(col("directory").alias("ancestor"))
        .agg(F.min(_license_declaration()).alias("declaration"))
    )
    depths = sequence(lit(0), size("directory"))
    ancestors = (
        scanned.filter(col("directory").isNotNull())
        .select("directory")
        .distinct()
        .withColumn(
            "ancestor", explode(transform(depths, lambda n: F.slice("directory", 1, n)))
        )
    )
    return (
        salted_join(ancestors, declarations, ["ancestor"])
        .groupBy("directory")
        .agg(max_by("declaration", size("ancestor")).alias("inherited"))
    )
