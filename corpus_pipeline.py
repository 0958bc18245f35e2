"""Convert raw documents to token ids: quality filtering, exact and near deduplication, source mixing, tokenization.

Run with ``spark-submit corpus_pipeline.py TABLES OUTPUT``, where TABLES contains ``documents.parquet``. Rerun
the same command to resume an interrupted run. Each stage takes the session, the previous stage's output and the
TABLES directory. All stages but the last return rows of ``documents`` unchanged, so nulls and extra columns pass
through, and empty input produces empty output.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession

from tenderlens.llm import exact_dedup, mixing, pieces, quality, simhash
from tenderlens.llm.queries import STANDARD_MIX, read_corpus
from tenderlens.session import build_session
from tenderlens.sources import files
from tenderlens.sources.scratch import materialize, release


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null and empty texts) or come from a rejected source."""
    return quality.drop_rejected(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by smallest id."""
    return exact_dedup.drop_exact_duplicates(docs, prefer_longest=True)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id per connected component of SimHash fingerprints within Hamming distance 3."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero, one or two times according to the standard mix. Rows without words are dropped."""
    return mixing.mix_documents(docs, **STANDARD_MIX)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into piece ids with BPE-dropout, and verify that they decode to the original text."""
    return pieces.encode(docs, pieces.load_model(spark))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared scratch directory."""
    docs = corpus = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        stage_input = docs
        docs = materialize(stage(spark, docs, sf_dir))
        if stage_input is not corpus:
            release(stage_input)
    return docs


def run_and_save(
    spark: SparkSession, tables_dir: str, output: str
) -> dict[str, DataFrame]:
    """Like :func:`run`, but save each stage's result under ``output`` and return the results by stage name.

    Each result is written to a staging directory and renamed once complete. Completed stages are skipped,
    so an interrupted run resumes where it stopped. Use a different ``output`` for different input documents.
    """
    docs, results = read_corpus(spark, tables_dir), {}
    for name, stage in STAGES:
        if not files.exists(spark, result_dir := f"{output}/{name}"):
            staging_dir = f"{output}/_drafts/{name}-{uuid.uuid4().hex}"
            stage(spark, docs, tables_dir).write.parquet(staging_dir)
            files.move(spark, staging_dir, result_dir)
        docs = results[name] = spark.read.parquet(result_dir)
    return results


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output",
        help="the folder for each stage's result; the last holds the token ids",
    )
    args = parser.parse_args()
    for name, result in run_and_save(
        build_session("corpus-pipeline"), args.tables, args.output
    ).items():
        print(f"{name}: {result.count()} rows")


if __name__ == "__main__":
    main()
