"""Turning raw documents into training tokens.

Five stages, each applied to all that the one before it kept: documents in no known language go,
one document of each group of near duplicates stays, passages that an earlier document has are
cut, sources are mixed to smoother shares, and what is left is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import byte_bpe, language, mixing, near_duplicates, repeated_passages
from tarmac.session import new_work_dir, read_table


USED = ["doc_id", "text", "lang", "source"]


def set_aside(docs: DataFrame) -> DataFrame:
    """The columns that stages use; all others in ``rest``, so that no result can clash with them."""
    others = [F.col(name) for name in docs.columns if name not in USED]
    return docs.select(*USED, F.struct(F.lit(0).alias("_"), *others).alias("rest"))


def restored(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The original columns in their order, undoing ``set_aside``."""
    return docs.select(*[F.col(name) if name in USED else F.col("rest")[name].alias(name) for name in columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with text in a language, which ``lang`` then names; null texts and those without letters go.

    Where no document has a label to learn from, all others stay, in an undetermined language.
    """
    samples = language.labelled_sample(docs, "doc_id", "text", "lang", passages=64, chars=320)
    known = language.identify(set_aside(docs.filter(F.col("text").rlike(r"\p{L}"))), samples)
    return restored(known.withColumn("lang", F.col("lang_pred")), docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group; rows without an id stay.

    Where rows share an id, each different text stays once.
    """
    found = near_duplicates.near_duplicates(docs)
    gone = found.filter("not kept").select("doc_id").distinct()
    kept = set_aside(docs).join(gone, "doc_id", "left_anti")
    named = kept.filter("doc_id is not null").withColumn("digest", F.sha2(F.col("text").cast("binary"), 256))
    single = named.dropDuplicates(["doc_id", "digest"]).select(*kept.columns)
    return restored(single.union(kept.select(*single.columns).filter("doc_id is null")), docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones have; those with nothing left go.

    What is left of a text keeps its line breaks and indentation.
    """
    cut = repeated_passages.remove_repeats(set_aside(docs), layout=True)
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    left = cut.filter("n_removed < n_words or n_words = 0").withColumn("text", text)
    return restored(left, docs.columns).withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str, copies: bool = False) -> DataFrame:
    """A sample in which large sources, languages and topics weigh less than in the documents.

    It has every document once. How often training has to read each for the sample to meet its
    targets is in ``copies``, which is added on request, beside the columns that stages use.
    """
    mixed = mixing.mix(set_aside(docs)).filter("sampled")
    return mixed.select(*USED, "copies") if copies else restored(mixed, docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str, copies: bool = False) -> DataFrame:
    """Token ids of every document, and whether they decode to its exact text; ``copies`` stays on request."""
    vocabulary = byte_bpe.read_vocabulary()
    counted = ["copies"] if copies else []
    texts = docs.select("doc_id", "lang", "source", "text", *counted)
    exact = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return byte_bpe.round_trip(texts, vocabulary).select(
        "doc_id", "lang", "source", "token_ids", F.size("token_ids").alias("n_tokens"), exact.alias("exact"), *counted
    )


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("mixing", mix_sources),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``, each saved in the shared folder before the next.

    Every document is encoded once; ``copies`` says how often training reads it.
    """
    docs = read_table(spark, sf_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        options = {"copies": True} if stage in (mix_sources, encode_documents) else {}
        stage(spark, docs, sf_dir, **options).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
