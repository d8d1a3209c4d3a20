"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is materialized as Parquet in the shared directory and read back by the next, so losing an
executor recomputes at most part of one stage. See each stage's operator and `lanemeter.llm` for the
handling of nulls, empty and long texts, ties, duplicate rows, empty tables and extra columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from lanemeter.llm import (
    decontamination,
    jaccard_join,
    line_frequency,
    packing,
    personal_data,
)
from lanemeter.llm.corpus import read_corpus, materialize
from lanemeter.llm.tokens import get_tokenizer_path
from lanemeter.session import build_session


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines; drop short, repetitive or boilerplate-heavy documents."""
    return line_frequency.filter_documents(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by Jaccard similarity of five-word shingles, at a threshold of 0.8."""
    return jaccard_join.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in `sf_dir`."""
    return decontamination.drop_contaminated(
        docs, read_corpus(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data with placeholder tags without dropping any documents."""
    return personal_data.mask_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk: its token IDs and position in a 2048-token sequence."""
    return packing.pack_pieces(
        packing.tokenize_into_pieces(docs, get_tokenizer_path(packing.TOKENIZER))
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in `sf_dir`."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline with the input and output paths given on the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="the folder with documents and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="a new location for the sequences"
    )
    args = parser.parse_args()
    chunks = run(build_session(), args.data)
    packing.assemble_sequences(chunks).write.parquet(args.output)


if __name__ == "__main__":
    main()
