"""Predefined corpus jobs. Each takes a SparkSession and a directory of tables stored as ``<name>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketrec.llm import ann, warc
from basketrec.llm.bpe import encode_documents
from basketrec.llm.language import fit_language_model, identify_languages
from basketrec.llm.lexicon_learning import learn_lexicon
from basketrec.llm.mixing import MixTarget, mix_sources, estimate_token_count
from basketrec.llm.simhash import near_duplicate_classes
from basketrec.llm.token_counts import count_tokens
from basketrec.llm.toxicity import score_toxicity
from basketrec.llm.vocabulary import read_rank_file, read_tokenizer_json, tokenizer_file
from basketrec.workspace import materialize, new_scratch_folder

# Near-uniform source weights for a token budget equal to the corpus size, capped at two epochs per source.
TRAINING_MIX = MixTarget(entropy=0.999, max_epochs=2.0)

COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_RANKS = "byte_bpe_multi_50k.tiktoken"
CONTEXT_TOKENS = 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Flag the 20% of documents held out from classifier training for evaluation. Null if ``doc_id`` is null."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 3-word-shingle SimHash and the minimum id in its component (Hamming distance <= 2)."""
    components = near_duplicate_classes(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def temperature_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training schedule that balances the sources, with one row each time a document is sampled."""
    documents = read_table(spark, data_dir, "documents")
    token_estimates = materialize(
        documents.select("doc_id", "source", estimate_token_count().alias("n_tokens"))
    )
    return mix_sources(token_estimates, TRAINING_MIX, tokens=F.col("n_tokens"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and language mix with a model fitted on the training split."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_language_model(documents.filter(~is_held_out()))
    return identify_languages(documents.select("doc_id", "text"), model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        F.to_json("languages").alias("languages"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document and flag those that exceed the 1,024-token context window."""
    vocabulary = read_tokenizer_json(tokenizer_file(COUNTING_TOKENIZER))
    counts = count_tokens(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a lexicon learned from the training split's labels."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    lexicon = learn_lexicon(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    return score_toxicity(documents, lexicon).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("hits").alias("n_hits"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, using revisit records for duplicate payloads, then read every record back."""
    index = warc.write_archives(
        read_table(spark, data_dir, "pages"), new_scratch_folder(spark, "warc")
    )
    records = warc.read_records(index)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return ann.nearest_neighbours(
        ann.build_index(embeddings), embeddings.filter("vec_id % 20 = 0"), k=20
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning SHA-256 digests of its token ids and decoded bytes."""
    vocabulary = read_rank_file(tokenizer_file(ENCODING_RANKS))
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    digests = F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return encode_documents(documents, vocabulary, packed=True, decode=True).select(
        "doc_id", "n_tokens", *digests
    )
