"""Build packed training sequences from raw documents: filter by quality, deduplicate, decontaminate, pack.

Each stage takes ``(spark, docs, sf_dir)``. The three filters return rows of ``docs`` with all their columns. The first
stage drops null and empty texts, and the second removes duplicate rows. Empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, crc32

from revtide.llm.decontamination import decontaminate
from revtide.llm.packing import pack_documents
from revtide.llm.pretokens import resolve_tokenizer_path
from revtide.llm.quality import filter_quality
from revtide.llm.queries import (
    END_ID,
    PACKING_TOKENIZER,
    SEQUENCE_TOKENS,
    read_text_table,
)
from revtide.llm.simhash import drop_near_duplicates
from revtide.operators.skew import repartition_small_scan
from revtide.session import build_session
from revtide.sources.workspace import make_temp_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules for their language and source."""
    return filter_quality(repartition_small_scan(docs, "doc_id"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(repartition_small_scan(docs, "doc_id"))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table in ``sf_dir``."""
    return decontaminate(
        repartition_small_scan(docs, "doc_id"),
        read_text_table(spark, sf_dir, "benchmark"),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids``, their checksum, and its sequence and offset."""
    packed_df = pack_documents(
        repartition_small_scan(docs, "doc_id"),
        resolve_tokenizer_path(PACKING_TOKENIZER),
        SEQUENCE_TOKENS,
        END_ID,
    )
    return packed_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the output of the last stage.

    Each stage's output is written as Parquet to a new folder under ``out``, by default in the shared checkpoint
    folder, and the next stage reads it from there.
    """
    out = out or make_temp_path(spark, "corpus")
    docs = read_text_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{out}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{out}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="new folder for the result of each stage")
    args = parser.parse_args()
    packed = run(build_session(), args.data, args.out)
    totals = packed.agg(
        count_if(col("piece") == 0), F.sum("length"), count_if(col("offset") == 0)
    ).first()
    print(
        "{} documents, {} tokens, {} sequences".format(
            *(total or 0 for total in totals)
        )
    )
