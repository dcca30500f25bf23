"""Report queries that each apply one operator to a full table in a folder of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    log10,
    octet_length,
    sha2,
    size,
    transform,
)

from gammatlas.llm import curriculum, packing, secrets
from gammatlas.llm.documents import sanitize_text, in_fold
from gammatlas.llm.jaccard import JaccardJoin
from gammatlas.llm.language import identify_language, train_language_model
from gammatlas.llm.ppm import train_ppm
from gammatlas.llm.scoring import score_documents
from gammatlas.llm.token_counts import count_tokens
from gammatlas.llm.token_files import read_token_files, write_token_files
from gammatlas.llm.tokenizing import resolve_tokenizer_path
from gammatlas.llm.unigram import train_unigram
from gammatlas.llm.vector_search import PartitionIndex
from gammatlas.sources import files
from gammatlas.sources.workspace import resolve_output_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

# Source weights start equal and change linearly during training, averaging 5, 2 and 1.
SOURCE_SCHEDULES = ((1, 9), (1, 3), (1, 1))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the corpus, with columns `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(files.join(folder, "documents.parquet"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text's log10 probability under PPM and unigram models, holding out 1 of 7 folds."""
    docs = read_documents(spark, folder).withColumn("held_out", in_fold(2, 7))
    train_docs = docs.filter(~col("held_out"))
    unigram_model = train_unigram(train_docs)
    models = {"words": unigram_model, "bytes": train_ppm(train_docs, normalize=True)}
    return score_documents(docs, models, keep=["doc_id", "held_out"]).select(
        "doc_id",
        "held_out",
        col("words.n_items").alias("n_tokens"),
        col("words.n_known").alias("n_known"),
        lit(unigram_model.n_tokens).cast("long").alias("train_tokens"),
        col("words.log10").alias("base_score"),
        col("bytes.log10").alias("score"),
        (-col("bytes.log10") / log10(lit(2)) / col("bytes.n_items")).alias(
            "bits_per_byte"
        ),
    )


def packed_sequences(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's location and checksum."""
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizers)
    pieces = packing.pack(
        read_documents(spark, folder), tokenizer_path, end_id=1, window=2048
    )
    return packing.renumber_sequences(_with_checksum(pieces).drop("position"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component at 80% Jaccard similarity of five-word shingles."""
    return JaccardJoin(read_documents(spark, folder)).components()


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report the credentials in each text: counts and a digest for known formats, plus all spans."""
    docs = read_documents(spark, folder)
    findings = secrets.find_secrets(docs, secrets.train_on_corpus(docs))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    return findings.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secrets.KNOWN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*secrets.KNOWN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each text's language with a model trained on the labels, holding out 1 of 5 folds."""
    docs = read_documents(spark, folder).withColumn("held_out", in_fold(0, 5))
    predictions = identify_language(
        docs, train_language_model(docs.filter(~col("held_out")))
    )
    n_spans = size("lang_spans").alias("n_spans")
    return predictions.select("doc_id", "held_out", "lang_pred", "score", n_spans)


def token_counts(
    spark: SparkSession, folder: str, tokenizers: str | None = None, limit: int = 1024
) -> DataFrame:
    """Return each text's byte and token counts, and whether its token count exceeds `limit`."""
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizers)
    return count_tokens(read_documents(spark, folder), tokenizer_path).select(
        "doc_id",
        octet_length(sanitize_text()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
    )


def token_file_digests(
    spark: SparkSession,
    folder: str,
    tokenizers: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read them back and return each document's checksum."""
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizers)
    output = resolve_output_folder(spark, output, "token_files")
    write_token_files(read_documents(spark, folder), output, tokenizer_path, end_id=2)
    return _with_checksum(read_token_files(spark, output))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report the words a curriculum samples from each document and its first position in training."""
    schedule = curriculum.round_robin_schedule(SOURCE_SCHEDULES)
    return curriculum.Curriculum(
        read_documents(spark, folder), schedule, max_repeats=3
    ).report()


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each vector whose ID is divisible by 20."""
    vectors = spark.read.parquet(files.join(folder, "embeddings.parquet"))
    return PartitionIndex(vectors).search(vectors.filter(col("vec_id") % 20 == 0), k=20)


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")
