"""Phrase matching using equi-joins, scalable to any number of phrases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_phrases(df: DataFrame, text_col: str, phrases: DataFrame) -> DataFrame:
    """Join `df` to `phrases` on each whole-word occurrence of `phrase` in `text_col`.

    Both sides must be normalised. The text column is dropped from the result. An n-gram is only
    built if a phrase of the same length starts with the same word, so the cost scales with the
    number of words in the text rather than the number of phrases.
    """
    words = F.split("phrase", " ")
    first_words = phrases.select(
        F.get(words, 0).alias("_word"), F.size(words).alias("_length")
    )
    max_length = first_words.agg(F.max("_length")).first()[0] or 1

    tokens = df.withColumn(text_col, F.split(text_col, " ")).select(
        "*", F.posexplode_outer(text_col).alias("_index", "_word")
    )
    candidates = tokens.withColumn(
        text_col, F.slice(text_col, F.col("_index") + 1, max_length)
    ).join(first_words.distinct(), "_word")
    valid_candidates = candidates.filter(F.size(text_col) >= F.col("_length"))
    ngrams = valid_candidates.withColumn(
        "phrase", F.array_join(F.slice(text_col, 1, F.col("_length")), " ")
    )
    return ngrams.drop(text_col, "_index", "_word", "_length").join(phrases, "phrase")
