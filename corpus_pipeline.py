"""Pipeline that turns raw documents into a tokenised training mixture.

Each stage consumes the full output of the previous one. All stages except the last return the retained rows unchanged,
with all their columns. Each result is checkpointed as Parquet in the shared directory, so losing an executor requires
recomputing at most part of one stage. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2

from hazeline.llm import mixing
from hazeline.llm.bpe import ByteBpe
from hazeline.llm.corpus import read_documents, text_bytes, row_as_struct
from hazeline.llm.exact_dedup import drop_exact_duplicates
from hazeline.llm.language_id import LanguageProfiles
from hazeline.llm.queries import RANK_FILE, round_trip_digests
from hazeline.llm.simhash import drop_near_duplicates
from hazeline.llm.vocabulary import resolve_tokenizer_path
from hazeline.session import build_session
from hazeline.workspace import stored


def identify_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Fit language profiles on labelled rows and drop texts that match no profile, are null, or have no letters."""
    return LanguageProfiles.fit(docs).accepted(docs)


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row with the largest id per distinct text, even if rows repeat. Null text is treated as empty."""
    return drop_exact_duplicates(docs, survivor="largest")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per SimHash cluster. Texts without words form a single cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample rows using the balanced mixing recipe.

    Null counts as a separate source and language. Duplicate rows get the same sampling decision.
    """
    return mixing.explode_samples(
        mixing.assign_sampling_rates(
            mixing.profile_documents(docs, ["doc_id", row_as_struct()])
        )
    ).select("document.*")


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode each text as packed ``token_ids`` (empty for null text) and flag whether they decode to the original."""
    bpe = ByteBpe(spark, resolve_tokenizer_path(RANK_FILE))
    metadata_cols = ["doc_id", "lang", "source"]
    encoded = bpe.round_trip(
        docs, [*metadata_cols, sha2(text_bytes(), 256).alias("text_sha256")]
    )
    with_digests = encoded.select(
        *metadata_cols, "text_sha256", "token_ids", *round_trip_digests()
    )
    return with_digests.withColumn(
        "decodes_to_text", col("decoded_sha256") == col("text_sha256")
    ).drop("text_sha256")


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", remove_exact_duplicates),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``<data_dir>/documents.parquet``."""
    docs = read_documents(spark, data_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to a tokenised training mixture."
    )
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the tokenised documents")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
