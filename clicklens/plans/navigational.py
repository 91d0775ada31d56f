"""Learning which queries are navigational from human judgments.

A navigational query names one site the user wants to reach ("www.x.example",
"m.shop.test", a site's own name).  The classifier is a Spark ML pipeline that
looks only at the keyword text: hashed character bigrams and trigrams, hashed
words, and a few URL-shape flags, fed to a multinomial naive Bayes model,
which trains in one aggregation pass over the examples (no iterative
optimiser, so its cost is one job however large the judgment set).  Training
examples are the judged keywords with a majority label (conflicting judgments
are voted, ties left out).  Scoring is a narrow per-row transform, so it runs
where the data sits; the log is first reduced to one row per keyword.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions.predicates import is_ranked, non_empty
from clicklens.plans.analytics import judgment_majority

_SHAPE_FEATURES_SQL = """
SELECT *, lower(keyword) AS text,
       CAST(instr(lower(keyword), 'www') > 0 AS DOUBLE) AS has_www,
       CAST(instr(keyword, '://') > 0 AS DOUBLE) AS has_scheme,
       CAST(lower(keyword) RLIKE '[a-z0-9-]+\\\\.[a-z]{2,}' AS DOUBLE) AS has_domain,
       CAST(instr(keyword, ' ') > 0 AS DOUBLE) AS has_space,
       CAST(keyword RLIKE '^[\\\\x00-\\\\x7F]*$' AS DOUBLE) AS is_ascii,
       log2(1 + length(keyword)) / 16 AS length_scaled
FROM __THIS__
"""

_SHAPE_COLUMNS = ["has_www", "has_scheme", "has_domain", "has_space", "is_ascii", "length_scaled"]


def build_pipeline(hash_bits: int = 16, smoothing: float = 1.0) -> Pipeline:
    """The untrained pipeline: keyword text in, ``probability`` and ``prediction`` out."""
    size = 1 << hash_bits
    chars = RegexTokenizer(inputCol="text", outputCol="chars", pattern="", gaps=True,
                           minTokenLength=1, toLowercase=False)
    words = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[\s.:/]+", gaps=True)
    bigrams = NGram(n=2, inputCol="chars", outputCol="bigrams")
    trigrams = NGram(n=3, inputCol="chars", outputCol="trigrams")
    hashed = [HashingTF(inputCol=c, outputCol=f"{c}_tf", numFeatures=size)
              for c in ("bigrams", "trigrams", "words")]
    assemble = VectorAssembler(inputCols=[h.getOutputCol() for h in hashed] + _SHAPE_COLUMNS,
                               outputCol="features")
    model = NaiveBayes(smoothing=smoothing, modelType="multinomial", labelCol="label")
    shape = SQLTransformer(statement=_SHAPE_FEATURES_SQL)
    return Pipeline(stages=[shape, chars, words, bigrams, trigrams, *hashed, assemble, model])


def training_examples(judgments: DataFrame) -> DataFrame:
    """One example per judged keyword with a majority label: (keyword, label 0/1)."""
    votes = judgment_majority(judgments).where(F.col("label").isNotNull())
    return votes.select("keyword", F.col("label").cast("double").alias("label"))


def train(judgments: DataFrame, model_path: str | None = None, **params) -> PipelineModel:
    """Fit the pipeline on the judgments; save it to ``model_path`` when given."""
    model = build_pipeline(**params).fit(training_examples(judgments))
    if model_path is not None:
        model.write().save(model_path)
    return model


def score_keywords(model: PipelineModel, keywords: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add ``probability`` (of navigational) and ``navigational`` to a table with ``keyword``."""
    scored = model.transform(keywords)
    probability = vector_to_array("probability")[1]
    extra = [c for c in keywords.columns if c != "keyword"]
    return scored.select("keyword", *extra, probability.alias("probability")).withColumn(
        "navigational", F.col("probability") >= F.lit(threshold))


def classify_log_keywords(log: DataFrame, model: PipelineModel) -> DataFrame:
    """Every distinct non-empty keyword of the log with its navigational probability."""
    keywords = log.where(non_empty("keyword")).select("keyword").distinct()
    return score_keywords(model, keywords).select("keyword", "probability", "navigational")


def learned_navigational_share(log: DataFrame, model: PipelineModel) -> DataFrame:
    """Share of ranked clicks whose keyword the model calls navigational.

    Ranked rows are first counted per keyword (partial aggregation), so the
    model scores each keyword once.  Returns one row: ranked_clicks,
    navigational_clicks, share (NULL without ranked clicks), and
    url_like_share, the rule-based direct-URL share over the same rows, for
    comparison.
    """
    ranked = log.where(is_ranked("rank"))
    per_keyword = ranked.groupBy(F.coalesce("keyword", F.lit("")).alias("keyword")).agg(
        F.count(F.lit(1)).alias("clicks"))
    scored = score_keywords(model, per_keyword)
    nav = F.col("navigational") & non_empty("keyword")
    url_like = F.coalesce(F.col("keyword").contains("www"), F.lit(False))
    totals = scored.agg(
        F.coalesce(F.sum("clicks"), F.lit(0)).cast("bigint").alias("ranked_clicks"),
        F.coalesce(F.sum(F.when(nav, F.col("clicks"))), F.lit(0)).cast("bigint").alias("navigational_clicks"),
        F.coalesce(F.sum(F.when(url_like, F.col("clicks"))), F.lit(0)).cast("bigint").alias("_url"))
    return totals.select(
        "ranked_clicks", "navigational_clicks",
        F.try_divide(F.col("navigational_clicks").cast("double"),
                     F.nullif(F.col("ranked_clicks"), F.lit(0)).cast("double")).alias("share"),
        F.try_divide(F.col("_url").cast("double"),
                     F.nullif(F.col("ranked_clicks"), F.lit(0)).cast("double")).alias("url_like_share"))
