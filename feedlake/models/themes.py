"""Discovery of themes not covered by the rules, by clustering the items' TF-IDF vectors."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF, Normalizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.text import tokens
from feedlake.operators.enrich import item_text
from feedlake.operators.ordered import top_k_per_group
from feedlake.operators.tables import union_all
from feedlake.rules import DEFAULT_RULES, Rules
from feedlake.skew import join_lookup
from feedlake.sources.scratch import materialize

# Feature hashing covers every word without collecting a vocabulary to the driver.
NUM_FEATURES = 2**16

# Prevents a zero vector when all of an item's words appear in every other item.
_MIN_WEIGHT = 0.001
_SEED = 1


def discover_themes(
    items: DataFrame,
    themes: int = 8,
    words_per_theme: int = 10,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Replace each item's title and summary with a ``theme`` id and that theme's top words.

    All words are used, with common ones down-weighted. Only items with no words get a null theme.
    """
    docs = items.withColumn("words", F.array_distinct(tokens(item_text(), rules)))
    docs = materialize(docs.drop("title", "summary"), "words")
    has_words = F.size("words") > 0
    if docs.filter(has_words).isEmpty():
        theme = F.lit(None).cast("int")
        top_words = F.lit(None).cast("array<string>")
        return docs.withColumns({"theme": theme, "theme_words": top_words}).drop(
            "words"
        )

    vectors = materialize(_with_tfidf_vectors(docs.filter(has_words)), "vectors")
    kmeans = KMeans(
        k=themes, predictionCol="theme", distanceMeasure="cosine", seed=_SEED
    )
    clustered = materialize(
        kmeans.fit(vectors).transform(vectors).drop("features"), "themes"
    )
    top_words = materialize(_top_theme_words(clustered, words_per_theme), "theme-words")
    labelled = join_lookup(clustered, top_words, ["theme"], ["words"])
    return union_all([docs.filter(~has_words), labelled]).drop("words")


def _with_tfidf_vectors(docs: DataFrame) -> DataFrame:
    term_freqs = HashingTF(
        numFeatures=NUM_FEATURES, inputCol="words", outputCol="counts"
    ).transform(docs)
    idf_weights = IDF(inputCol="counts").fit(term_freqs).idf + _MIN_WEIGHT
    scaler = ElementwiseProduct(
        scalingVec=idf_weights, inputCol="counts", outputCol="weighted"
    )
    normalizer = Normalizer(inputCol="weighted", outputCol="features")
    return normalizer.transform(scaler.transform(term_freqs)).drop("counts", "weighted")


def _top_theme_words(df: DataFrame, num_words: int) -> DataFrame:
    """Return the words that are both frequent and overrepresented in each theme."""
    sizes = dict(df.groupBy("theme").count().collect())
    theme_share = F.lit(
        [sizes.get(n, 0) / sum(sizes.values()) for n in range(max(sizes) + 1)]
    )
    counts = (
        df.select("theme", F.explode("words").alias("word"))
        .groupBy("theme", "word")
        .count()
    )
    expected = (
        F.sum("count").over(Window.partitionBy("word")) * theme_share[F.col("theme")]
    )
    scored = counts.withColumn(
        "excess", F.col("count") * F.log(F.col("count") / expected)
    )
    top_words = top_k_per_group(
        scored, ["theme"], [F.desc("excess"), "word"], num_words
    )
    ranked = F.sort_array(F.collect_list(F.struct("rank", "word")))
    return top_words.groupBy("theme").agg(ranked["word"].alias("theme_words"))
