"""Review text to terms and hashed term counts, as MLlib feature stages.

The same stages serve reports (tokens, bigrams, vocabularies) and the
sentiment model, and they are saved inside the model, so a text is turned
into features identically in training, batch scoring and the stream.

Terms of a text: delete the characters ``, . ! ? : ;``, trim, lower-case,
split on white space dropping empty tokens, drop the default English stop
words (MLlib's list, which includes not, no and nor), keeping order and
repeats; then append the adjacent pairs of the remaining words.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    IDF,
    HashingTF,
    NGram,
    RegexTokenizer,
    SQLTransformer,
    StopWordsRemover,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Punctuation deleted before tokenising.
DELETED_PUNCTUATION = "[,.!?:;]"
# Hash buckets: twenty for parity with the original model, 2^18 for the trained one.
PARITY_BUCKETS = 20
MODEL_BUCKETS = 262_144


def normalize_text(c: Column | str) -> Column:
    """Delete ``, . ! ? : ;``, trim and lower-case."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(F.regexp_replace(c, DELETED_PUNCTUATION, "")))


def term_stages(text_col: str = "text", normalize: bool = True, unigrams: bool = True,
                stop_words: list[str] | None = None) -> list:
    """Stages adding ``words`` (stop-word free), ``bigrams`` and ``terms``.

    ``normalize=False`` keeps punctuation attached to words; ``unigrams=False``
    makes ``terms`` the bigrams alone.
    """
    cleaned = (f"lower(trim(regexp_replace(coalesce({text_col}, ''), '{DELETED_PUNCTUATION}', '')))"
               if normalize else f"lower(coalesce({text_col}, ''))")
    words = StopWordsRemover.loadDefaultStopWords("english") if stop_words is None else stop_words
    remover = StopWordsRemover(inputCol="tokens", outputCol="words", stopWords=words)
    terms = "concat(words, bigrams)" if unigrams else "bigrams"
    return [
        SQLTransformer(statement=f"SELECT *, {cleaned} AS normalized FROM __THIS__"),
        RegexTokenizer(inputCol="normalized", outputCol="tokens", pattern="\\s+", gaps=True,
                       minTokenLength=1, toLowercase=False),
        remover,
        NGram(n=2, inputCol="words", outputCol="bigrams"),
        SQLTransformer(statement=f"SELECT *, {terms} AS terms FROM __THIS__"),
    ]


def hashing_stage(num_features: int = PARITY_BUCKETS) -> HashingTF:
    """Raw term counts in ``num_features`` buckets (MurmurHash3 x86 32-bit, seed 42)."""
    return HashingTF(inputCol="terms", outputCol="features", numFeatures=num_features)


def text_terms(df: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """``df`` with words, bigrams and terms columns added (working columns dropped)."""
    model = PipelineModel(stages=term_stages(text_col, **options))
    return model.transform(df).drop("normalized", "tokens")


def each_term(df: DataFrame, *columns: str) -> DataFrame:
    """``columns`` and ``term``, one row for each term of each text.

    A plain explode would first test that a text has terms, which splits the text once more.
    """
    terms = text_terms(df).select(*columns, F.explode_outer("terms").alias("term"))
    return terms.where(F.col("term").isNotNull())


def featurize(df: DataFrame, num_features: int = PARITY_BUCKETS, text_col: str = "text",
              **options) -> DataFrame:
    """``df`` with terms and a hashed term-count ``features`` vector."""
    stages = term_stages(text_col, **options) + [hashing_stage(num_features)]
    return Pipeline(stages=stages).fit(df).transform(df).drop("normalized", "tokens")


def tf_idf(df: DataFrame, num_features: int = MODEL_BUCKETS, text_col: str = "text") -> DataFrame:
    """``df`` with hashed term counts rescaled by inverse document frequency.

    IDF is ln((documents + 1) / (documents with the bucket + 1)), fitted on
    ``df`` itself in one aggregation pass.
    """
    stages = term_stages(text_col) + [
        HashingTF(inputCol="terms", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features")]
    return Pipeline(stages=stages).fit(df).transform(df).drop("normalized", "tokens")


def term_counts(df: DataFrame, key: str = "review_id", text_col: str = "text") -> DataFrame:
    """(key, features): each document's terms with their counts, in term order.

    Terms stand for themselves, so no vocabulary is fitted and none is left
    out. A document without terms has an empty list.
    """
    seen = text_terms(df, text_col).groupBy(key).agg(F.array_sort(F.flatten(F.collect_list("terms"))).alias("sorted"))
    # In term order, a term's count is the way from its first place to that of the next term.
    place = F.sequence(F.lit(0), F.size("sorted") - 1)
    starts = F.filter(place, lambda i: (i == 0) | (F.get("sorted", i) != F.get("sorted", i - 1)))
    firsts = seen.withColumn("starts", F.when(F.size("sorted") > 0, starts).otherwise(F.array().cast("array<int>")))
    return firsts.select(key, F.transform("starts", lambda i, n: F.struct(
        F.get("sorted", i).alias("term"),
        (F.coalesce(F.get("starts", n + 1), F.size("sorted")) - i).cast("long").alias("count"))).alias("features"))
