"""Five-stage pipeline that builds a training mix from raw documents.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages except the last
preserve their input columns. Documents with null or empty text, a null or duplicate doc_id, or extra columns are
accepted like any other; see each operator's docstring for how it handles them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scentlake.llm import mixing, queries
from scentlake.llm.contamination import remove_contaminated_docs
from scentlake.llm.repeats import remove_repeated_substrings
from scentlake.llm.simhash import remove_near_duplicates
from scentlake.llm.tables import materialise_and_clean_up, read_table, unpack_rows
from scentlake.llm.toxicity import remove_toxic_docs

# Low enough to catch any passage of over 50 words of ordinary prose, high enough to skip boilerplate lines and notices.
MIN_DUPLICATE_BYTES = 250


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on the labels in `sf_dir`. A no-op without labels."""
    return remove_toxic_docs(docs, queries.train_toxicity_model(spark, docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per SimHash cluster. Duplicate rows share a cluster, as do all texts with no words."""
    return remove_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated substrings from each text, update n_chars, and drop documents left blank by the removal."""
    deduplicated = remove_repeated_substrings(
        docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("doc")),
        MIN_DUPLICATE_BYTES,
    )
    is_modified = F.size("removed_spans") > 0
    n_chars = F.when(is_modified, F.length("kept_text")).otherwise(F.col("doc.n_chars"))
    remaining = deduplicated.filter(~is_modified | F.col("kept_text").rlike(r"\S"))
    return unpack_rows(remaining, text=F.col("kept_text"), n_chars=n_chars).to(
        docs.schema.toNullable()
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in `sf_dir`."""
    return remove_contaminated_docs(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to reach the source weights. Documents with no words are excluded.

    Returns one row per copy, with the columns size, source_size, target, copies and copy added.
    """
    weighting = mixing.round_robin_weights(queries.SOURCE_WEIGHTS)
    return mixing.explode_copies(
        mixing.with_copy_counts(docs, mixing.word_count(F.col("text")), weighting)
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the training mix.

    Each stage's output is written as Parquet and read by the next. After the write, the stage's intermediate tables
    and the previous stage's output are released, so copies of the corpus do not accumulate.
    """

    def run_stages(n_stages: int) -> DataFrame:
        if n_stages == 0:
            return read_table(spark, sf_dir, "documents")
        _, stage = STAGES[n_stages - 1]
        return materialise_and_clean_up(
            lambda: stage(spark, run_stages(n_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))
