"""Each corpus operator over the ``documents`` table of a folder, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acctmend.llm import bpe, ctw, divergence, langid, mixing, packing, pii, quality, repeats, simhash, variants
from acctmend.llm.text import documents, in_fold, tokenizer_text

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document packed into sequences of at most 4,096 tokens; one row per piece."""
    return packing.with_checksums(packing.pack(documents(spark, root), tokenizer_text(name=TOKENIZER), END_OF_DOCUMENT))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    coded = bpe.encode_and_decode(documents(spark, root), tokenizer_text(name=TOKENIZER))
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in every document, with the terms that reveal it."""
    found = pii.find_personal_data(documents(spark, root))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    rank = lambda s: F.array_position(F.array(*map(F.lit, pii.KINDS)), s["kind"])
    order = lambda a, b: F.signum((a["start"] - b["start"]) * 10 + F.signum(rank(a) - rank(b))).cast("int")
    both = F.when(F.size("terms") == 0, F.col("spans")).otherwise(F.array_sort(F.concat("spans", "terms"), order))
    return found.select(
        "doc_id", *[count(kind) for kind in pii.KINDS[:4]], F.sha2(_listed(F.col("spans")), 256).alias("base_sha256"), _listed(both).alias("spans")
    )


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-copy group of every document."""
    return simhash.near_copies(documents(spark, root))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, with profiles from three of four folds of documents."""
    docs, held_out = documents(spark, root), in_fold(2, of=4)
    profiles = langid.learn_profiles(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), langid.predicted(profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """What the quality rules look at in every document, and whether it is kept."""
    shown = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    judged = quality.judged(documents(spark, root).select("doc_id", "text"), show=shown)
    failed = quality.RULES["few_words"](F.col) | quality.RULES["repeated_words"](F.col)
    return judged.select("doc_id", *shown, failed.alias("base_failed"), F.col("rejected_by").isNull().alias("kept"))


def text_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Words that every document loses and keeps when passages of 35 words may stand only once."""
    found = repeats.repeated_passages(documents(spark, root))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document, by a model of six of seven folds of documents."""
    return ctw.text_scores(documents(spark, root), held_out=in_fold(2, of=7))


def source_divergences(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that mark each out."""
    return divergence.source_divergences(documents(spark, root))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The words that each document gives to a mix of all sources by weight."""
    return mixing.mixed(documents(spark, root))


def spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Each frequent word of the documents with the form that it is a variant of."""
    return variants.spelling_variants(variants.frequent_words(documents(spark, root)))
