"""Turn raw documents into training tokens: language ID, toxicity filtering, deduplication, source mixing, encoding.

Each stage takes the session, the previous stage's output and the input table directory. Its result is written to
shared storage as Parquet and read back, so executor loss never causes an earlier stage to be recomputed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketrec.llm.bpe import encode_documents
from basketrec.llm.language import fit_language_model, filter_by_language
from basketrec.llm.lexicon_learning import learn_lexicon
from basketrec.llm.mixing import sample_documents
from basketrec.llm.queries import ENCODING_RANKS, TRAINING_MIX, is_held_out, read_table
from basketrec.llm.simhash import drop_near_duplicates
from basketrec.llm.toxicity import drop_toxic
from basketrec.llm.vocabulary import read_rank_file, tokenizer_file
from basketrec.workspace import new_scratch_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters or have no known majority language. Bilingual texts are retained.

    Retained rows are unchanged, including duplicates. The language model is trained on the documents in ``sf_dir``;
    if none of them is labelled, no language is known and all rows are dropped.
    """
    model = fit_language_model(
        read_table(spark, sf_dir, "documents").filter(~is_held_out())
    )
    return filter_by_language(docs, model, min_score=0.5)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts with a toxicity score >= 0.5. Other rows, including duplicates and null or empty texts, are unchanged.

    The lexicon is learned from the labelled documents in ``sf_dir``, whether or not they are still in ``docs``.
    """
    labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    return drop_toxic(
        docs, learn_lexicon(read_table(spark, sf_dir, "documents"), labels)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster, choosing the smallest ID. Null and empty texts are duplicates of each other."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, emitting one row per draw. Null is a separate source."""
    return sample_documents(docs, TRAINING_MIX)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace text with packed token IDs and SHA-256 digests of the IDs and decoded text. Null is treated as empty."""
    encoded = encode_documents(
        docs, read_rank_file(tokenizer_file(ENCODING_RANKS)), packed=True, decode=True
    )
    digests = {
        "ids_sha256": F.sha2("token_ids", 256),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return encoded.withColumns(digests).drop("text", "token_offsets", "decoded")


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", balance_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(
            f"{scratch_dir}/{name}", compression="zstd"
        )
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
