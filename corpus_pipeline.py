r"""From raw documents to token files: filter, deduplicate, decontaminate, mix and tokenize.

    spark-submit --py-files seatledger.zip --conf spark.checkpoint.dir=hdfs:///scratch \
        corpus_pipeline.py hdfs:///corpus hdfs:///tokens

The input directory contains ``documents.parquet``, ``labels.parquet`` and ``benchmark.parquet``.
Each stage is a function of ``(spark, docs, sf_dir)`` that processes the previous stage's output.
All stages except the last preserve the document schema. See each operator's docstring for how it
handles nulls, empty text and duplicate rows. Every stage accepts an empty DataFrame.
"""

from __future__ import annotations

import argparse
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatledger.llm.decontamination import drop_contaminated
from seatledger.llm.frames import Workspace
from seatledger.llm.labels import training_labels
from seatledger.llm.mixing import MixtureConfig, mix_sources
from seatledger.llm.near_duplicates import drop_near_duplicates
from seatledger.llm.quality import fit_quality, filter_by_quality
from seatledger.llm.queries import EVENING_OUT, read_input, write_and_verify_tokens
from seatledger.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the quality labels and drop the documents it rejects."""
    labels = training_labels(read_input(spark, sf_dir, "labels"), "quality")
    return filter_by_quality(docs, fit_quality(docs, labels))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark."""
    return drop_contaminated(docs, read_input(spark, sf_dir, "benchmark"))


def mix(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    recipe: MixtureConfig = EVENING_OUT,
    schedule: str | None = None,
) -> DataFrame:
    """Rebalance the sources and write the training order to the ``schedule`` directory.

    Large sources are downsampled. Documents from small sources may appear twice with the same id.
    """
    return mix_sources(docs, recipe, annotate=False, schedule=schedule)


def tokenize(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the token files and return each document's location, length and checksum."""
    return write_and_verify_tokens(docs, output)


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("tokens", tokenize),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    recipe: MixtureConfig = EVENING_OUT,
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing to Parquet between stages.

    Token files are written in id order to the new directory ``output``, or to scratch space by
    default. ``<output>.schedule`` lists the ids in mixture order.
    """
    output = (output or f"{Workspace(spark).folder}/tokens").rstrip("/")
    stage_kwargs = {mix: {"recipe": recipe, "schedule": f"{output}.schedule"}}
    *transform_stages, (_, write_stage) = STAGES
    docs = read_input(spark, sf_dir, "documents")
    with Workspace(spark) as workspace:
        for _, stage in transform_stages:
            docs = workspace.store(
                stage(spark, docs, sf_dir, **stage_kwargs.get(stage, {}))
            )
        return write_stage(spark, docs, sf_dir, output)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("folder", help="the folder with the input tables")
    parser.add_argument("output", help="a new folder for the token files")
    for name, value in asdict(EVENING_OUT).items():
        option = f"--{name.replace('_', '-')}"
        parser.add_argument(
            option, type=type(value), default=value, help=f"for mixing: {value}"
        )
    args = vars(parser.parse_args())
    input_dir = args.pop("folder")
    output_dir = args.pop("output")
    manifest_df = run(build_session(), input_dir, output_dir, MixtureConfig(**args))
    doc_count, token_count = manifest_df.agg(F.count("*"), F.sum("n_tokens")).first()
    print(f"Wrote and read back {token_count or 0} tokens of {doc_count} documents.")


if __name__ == "__main__":
    main()
