"""Pipeline that converts raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage, and the input table directory.
All stages except the last preserve the input columns. See each stage's operator for how it handles
null, empty and very long texts, duplicate rows, empty tables and extra columns.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from gammatlas.llm import curriculum, language, packing, secrets
from gammatlas.llm.jaccard import JaccardJoin
from gammatlas.llm.queries import SOURCE_SCHEDULES, WORD_TOKENIZER, read_documents
from gammatlas.llm.tokenizing import resolve_tokenizer_path
from gammatlas.session import build_session
from gammatlas.sources.workspace import materialize_result, release


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on `lang` and drop texts not mainly in a known language."""
    return language.filter_by_language_score(docs, language.train_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates."""
    return JaccardJoin(docs, n_words=5, threshold=0.8).survivors()


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder. No rows are dropped; clean ones are unchanged."""
    return secrets.redact_secrets(docs, secrets.train_on_corpus(docs), length="n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times by source weight, and sort into training order."""
    mix = curriculum.Curriculum(
        docs, curriculum.round_robin_schedule(SOURCE_SCHEDULES), max_repeats=3
    )
    return mix.in_training_order(position=None)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into 2,048-token sequences, in storage order."""
    ordered_df = packing.with_storage_position(docs)
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER)
    packed_df = packing.pack(
        ordered_df, tokenizer_path, end_id=1, window=2048, order="position"
    )
    return packed_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing the output of each."""
    docs = read_documents(spark, sf_dir)
    for stage_index, (_, stage) in enumerate(STAGES):
        result_df = materialize_result(stage, spark, docs, sf_dir)
        if stage_index:
            release(docs)
        docs = result_df
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine, with so many cores"
    )
    args = parser.parse_args()
    spark = build_session("corpus_pipeline", args.local_cores)
    run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
