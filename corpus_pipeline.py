"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of (spark, docs, sf_dir). All but the last return the retained rows with
the input columns. `run` writes each result to Parquet and passes it to the next stage.
Nulls, empty texts, duplicate rows and empty tables are handled as documented by each operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopspan.llm.frames import unnest_row
from hopspan.llm.near_duplicates import drop_near_duplicates
from hopspan.llm.packing import pack_pieces, tokenize_pieces
from hopspan.llm.quality import assess_quality, train_quality_model
from hopspan.llm.queries import PACKING_VOCABULARY
from hopspan.llm.substrings import remove_repeated_passages
from hopspan.llm.token_ids import vocabulary_path
from hopspan.llm.toxicity import score_toxicity, train_toxicity_model
from hopspan.plans.scratch import ScratchFolder, scratch_scope
from hopspan.sources.datasets import read_table
from hopspan.sources.results import store


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality rules or model, including null and empty texts."""
    model = train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return (
        assess_quality(_nest_row_with_text(docs), model).where("kept").select("row.*")
    )


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5. Without labels, all are kept."""
    model = train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return (
        score_toxicity(_nest_row_with_text(docs), model)
        .where("predicted = 0")
        .select("row.*")
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate clusters linked by 80% five-word shingle similarity, keeping the lowest id."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of 35 words or more and update `n_chars` if present.

    Documents whose entire text is removed are dropped.
    """
    deduplicated = remove_repeated_passages(_nest_row_with_text(docs)).where(
        "n_removed = 0 OR n_removed < n_words"
    )
    updates = {"text": F.col("kept_text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = F.expr("if(n_removed > 0, length(kept_text), row.n_chars)")
    return unnest_row(deduplicated, **updates)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document piece with its token ids and its position in a 4096-token sequence."""
    pieces = tokenize_pieces(docs, vocabulary_path(PACKING_VOCABULARY), by_word=True)
    packed = pack_pieces(pieces).withColumn("ids_crc32", F.crc32("ids"))
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("toxicity", keep_civil),
    ("minhash_near_dedup", keep_one_of_each),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, storing at most two outputs at once."""
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = ScratchFolder(spark, name)
        with scratch_scope():
            docs = store(stage(spark, docs, sf_dir), f"{folder.path}/rows")
        if previous_folder:
            previous_folder.release()
        previous_folder = folder
    return docs


def _nest_row_with_text(docs: DataFrame) -> DataFrame:
    """Return (doc_id, text, row), nesting the input in `row` to avoid column name collisions."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))
