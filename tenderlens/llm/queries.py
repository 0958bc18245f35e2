"""Predefined queries that each apply one operator to the full ``documents`` or ``pages`` table in a directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.llm import (
    exact_dedup,
    html_extraction,
    licences,
    mixing,
    personal_data,
    pieces,
    quality,
    simhash,
    substring_dedup,
    warc,
)
from tenderlens.llm.example_pages import generate_example_pages
from tenderlens.llm.expressions import words
from tenderlens.sources import files
from tenderlens.sources.scratch import scratch_folder
from tenderlens.sources.tables import table_path

# The standard mix targets 1.5x the corpus word count, with at most two copies of each document.
STANDARD_MIX = {
    "weights": mixing.cycled_weights(3, 1, 2),
    "share": 1.5,
    "max_copies": 2,
}
_ROW_GROUP_BYTES = 128 << 20


def sanitised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's personal data by kind, all spans to change as ``kind:start:end``, and its sanitised text."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    kinds = [entity_type.name for entity_type in personal_data.ENTITY_TYPES]
    return personal_data.sanitise(read_corpus(spark, tables_dir)).select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.col("text").alias("sanitised_text"),
    )


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect each document's licence and supporting paragraphs with a classifier trained on the built-in notices."""
    model = licences.train_model(licences.generate_example_paragraphs(spark))
    return licences.scan_documents(read_corpus(spark, tables_dir), model)


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate with a model trained on the built-in labelled pages."""
    model = html_extraction.train_extractor(generate_example_pages(spark))
    extracted_df = html_extraction.extract_main_text(
        read_corpus(spark, tables_dir, "pages"), model
    )
    return extracted_df.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "confidence",
    )


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokenise each document with 10% BPE-dropout and report whether the ids decode to the original text."""
    return pieces.encode(read_corpus(spark, tables_dir), pieces.load_model(spark))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace differences, and mark the longest in each group as kept."""
    groups_df = exact_dedup.find_exact_duplicates(
        read_corpus(spark, tables_dir), prefer_longest=True
    )
    return groups_df.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the number of words that each document contributes to the standard mix."""
    plan_df = mixing.plan_mix(read_corpus(spark, tables_dir), **STANDARD_MIX)
    return plan_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return per-document statistics after removing every 50-word window that also occurs in an earlier document."""
    deduped_df = substring_dedup.remove_duplicate_substrings(
        read_corpus(spark, tables_dir), window=50
    )
    digest = F.sha2(F.concat_ws(" ", words(F.col("text"))), 256)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the pages to WARC archives and read their records back. A corrupt byte range raises an error."""
    archive_dir = scratch_folder(spark, "archives")
    warc.write_archives(read_corpus(spark, tables_dir, "pages"), archive_dir)
    error_message = F.format_string(
        "Bytes %d to %d of %s are damaged: %s", "start", "end", "path", "damage"
    )
    return warc.read_archives(spark, archive_dir).select(
        F.when(F.isnull("damage"), warc.page_id(F.col("record_id")))
        .otherwise(F.raise_error(error_message))
        .alias("page_id"),
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        warc.page_id(F.col("refers_to")).alias("refers_to"),
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed rules, and document- and host-level filter results."""
    return quality.judge_documents(read_corpus(spark, tables_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.concat_ws(",", "failed_rules").alias("failed_rules"),
        "host",
        "host_failure_rate",
        "host_rejected",
    )


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its connected component at Hamming distance <= 3."""
    components_df = simhash.find_near_copies(
        read_corpus(spark, tables_dir), shingle_words=3, radius=3
    )
    return components_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def read_corpus(
    spark: SparkSession, tables_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a full table. A single small file is repartitioned, as it would otherwise be processed by one task."""
    path = table_path(tables_dir, table_name)
    df = spark.read.parquet(path)
    if files.is_folder(spark, path) or not files.is_smaller_than(
        spark, path, _ROW_GROUP_BYTES
    ):
        return df
    return df.repartition(spark.sparkContext.defaultParallelism, df[0])
