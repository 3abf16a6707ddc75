"""Tests for language identification."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from hazeline.llm import queries
from hazeline.llm.corpus import read_documents
from hazeline.llm.language_id import HypervectorConfig, LanguageProfiles, ProfileEncoder
from tests.llm.support import collect_by_id, make_corpus
from tests.support import get_data_dir, read_arrow_table


@pytest.fixture(scope="module")
def profiles(spark, small_dir):
    return LanguageProfiles.fit(read_documents(spark, small_dir))


def test_predicts_language_of_held_out_documents(spark):
    results = collect_by_id(queries.languages(spark, get_data_dir("sf0.01")))
    documents = read_arrow_table(get_data_dir("sf0.01"), "documents").to_pylist()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        for row in results.values()
    )
    assert all(0 <= row.score <= 1 for row in results.values())
    correct = [
        results[row["doc_id"]].lang_pred == row["lang"]
        for row in documents
        if results[row["doc_id"]].held_out
    ]
    assert np.mean(correct) > 0.98


def test_only_texts_without_letters_are_undetermined(spark, corpus_dir, texts):
    for doc_id, row in collect_by_id(queries.languages(spark, corpus_dir)).items():
        has_letter = any(map(str.isalpha, texts[doc_id] or ""))
        assert (
            row.lang_pred in ("de", "en", "es", "fr")
            if has_letter
            else (row.lang_pred, row.score) == ("und", 0)
        )


def test_profile_is_sum_of_products_of_rotated_letter_vectors():
    encoder = ProfileEncoder(HypervectorConfig(dimensions=64))
    signs = 1 - 2 * np.unpackbits(encoder.rotated[0], axis=1).astype(int)

    def encode(trigram):
        letter_vectors = signs[encoder.symbols[[ord(letter) for letter in trigram]]]
        return (
            np.roll(letter_vectors[0], 16)
            * np.roll(letter_vectors[1], 8)
            * letter_vectors[2]
        )

    expected = encode("  a") + 2 * encode(" ab") + 2 * encode("ab ") + encode("b a")
    assert (
        encoder.bundle(*encoder.count_grams("Ab, 12 aB!")).tolist() == expected.tolist()
    )


def test_prototypes_do_not_depend_on_partitioning(spark, small_dir, profiles):
    refitted = LanguageProfiles.fit(read_documents(spark, small_dir).repartition(3))
    assert refitted.languages == profiles.languages
    assert np.array_equal(refitted.prototypes, profiles.prototypes)


def test_rejects_unknown_scripts_and_accepts_known_languages(
    spark, small_dir, profiles
):
    docs = read_documents(spark, small_dir)
    assert profiles.accepted(docs).count() >= docs.count() - 1
    assert profiles.accepted(
        make_corpus(spark, ["совсем другие буквы", "12345", None])
    ).isEmpty()


def test_without_labels_only_texts_without_letters_are_rejected(spark):
    docs = make_corpus(spark, ["words", "123", None]).withColumn("lang", lit(None))
    empty_profiles = LanguageProfiles.fit(docs)
    assert {row.lang_pred for row in empty_profiles.identify(docs).collect()} == {"und"}
    assert [row.text for row in empty_profiles.accepted(docs).collect()] == ["words"]


def test_language_ties_are_broken_alphabetically(spark):
    docs = make_corpus(spark, ["same", "same"]).withColumn(
        "lang", expr("if(doc_id = 0, 'zz', 'aa')")
    )
    assert {
        row.lang_pred for row in LanguageProfiles.fit(docs).identify(docs).collect()
    } == {"aa"}
