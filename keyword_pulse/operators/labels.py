"""Human sentiment judgements: consensus, lexicon comparison, learned model."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, OneHotEncoder, RegexTokenizer, StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyword_pulse.functions.lexicon import DEFAULT_LEXICON, NEGATIVE, NEUTRAL, POSITIVE, SENTIMENTS, Lexicon, sentiment
from keyword_pulse.functions.text import lowered
from keyword_pulse.operators.keywords import with_computed

# Label spellings annotators type, after trimming and lower-casing.
LABEL_ALIASES = {"positive": POSITIVE, "pos": POSITIVE, "negative": NEGATIVE, "neg": NEGATIVE, "neutral": NEUTRAL, "neu": NEUTRAL}


def clean_label(label: Column) -> Column:
    """Trim and lower a typed label; map ``pos``/``neg``/``neu``; else null."""
    aliases = F.create_map(*[F.lit(x) for pair in LABEL_ALIASES.items() for x in pair])
    return F.try_element_at(aliases, F.lower(F.trim(label)))


def consensus_labels(post_labels: DataFrame) -> DataFrame:
    """``post_id, consensus``: the value more annotators gave than any other.

    Per (post, annotator) only the latest valid judgement counts (latest
    ``labeled_at``, then larger ``label_id``).  Ties give no consensus.
    The labels are shuffled once, on ``post_id``; the three aggregations
    below all reuse that partitioning.
    """
    valid = post_labels.select(
        "post_id", "annotator_id", "label_id", "labeled_at", clean_label(F.col("label")).alias("value")
    ).where(F.col("value").isNotNull())
    by_post = valid.repartition("post_id")
    latest = by_post.groupBy("post_id", "annotator_id").agg(
        F.max_by("value", F.struct("labeled_at", "label_id")).alias("value")
    )
    votes = latest.groupBy("post_id", "value").agg(F.count(F.lit(1)).alias("n"))
    ranked = votes.groupBy("post_id").agg(F.sort_array(F.collect_list(F.struct("n", "value")), asc=False).alias("v"))
    top, second = F.col("v")[0], F.get(F.col("v"), 1)
    return ranked.where((F.size("v") == 1) | (top["n"] > second["n"])).select(
        "post_id", top["value"].alias("consensus")
    )


def stem_label_report(posts: DataFrame, post_labels: DataFrame, lexicon: Lexicon = DEFAULT_LEXICON) -> DataFrame:
    """How human judges rate the posts that contain each stem, one row per stem.

    ``posts`` counts distinct posts with a consensus, ``judged_positive``,
    ``judged_negative`` and ``judged_neutral`` those with that consensus.
    """
    polarity = {stem: POSITIVE for stem in lexicon.positive} | {stem: NEGATIVE for stem in lexicon.negative}
    text = F.col("_low")
    low = with_computed(posts.select("post_id", "text"), _low=lowered("text"))
    held = F.array_compact(F.array(*[F.when(text.contains(F.lit(stem)), F.lit(stem)) for stem in polarity]))
    found = low.select("post_id", F.explode(held).alias("stem")).dropDuplicates()
    judged = found.join(consensus_labels(post_labels), "post_id").groupBy("stem").agg(
        F.count(F.lit(1)).alias("posts"), *[F.count_if(F.col("consensus") == s).alias(f"judged_{s}") for s in SENTIMENTS]
    )
    stems = posts.sparkSession.createDataFrame(list(polarity.items()), "stem string, polarity string")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("posts", *[f"judged_{s}" for s in SENTIMENTS])]
    return stems.join(judged, "stem", "left").select("stem", "polarity", *counts)


def labelled_posts(posts: DataFrame, post_labels: DataFrame) -> DataFrame:
    """``post_id, text, consensus`` for distinct posts with text and consensus.

    The join comes first: when the consensus side is small, adaptive
    execution broadcasts it and the posts are not shuffled at all; when it
    is large, the sort-merge join's skew handling splits a post delivered
    many times.  Copies are then dropped with a partial (per-task) step
    before their shuffle.
    """
    consensus = consensus_labels(post_labels)
    texts = posts.select("post_id", "text").where(F.col("text").isNotNull())
    return texts.join(consensus, "post_id").dropDuplicates(["post_id"])


def lexicon_vs_labels(posts: DataFrame, post_labels: DataFrame, lexicon: Lexicon = DEFAULT_LEXICON) -> DataFrame:
    """Nine rows ``human_label, lexicon_label, posts`` counting distinct posts."""
    low = with_computed(labelled_posts(posts, post_labels).select(F.col("consensus").alias("h"), "text"), _t=lowered("text"))
    rated = low.select("h", sentiment(F.col("_t"), lexicon).alias("l"))
    pairs = [(h, l) for h in SENTIMENTS for l in SENTIMENTS]
    counts = rated.agg(*[F.count_if((F.col("h") == h) & (F.col("l") == l)).alias(f"{h}_{l}") for h, l in pairs])
    rows = F.array(
        *[
            F.struct(F.lit(h).alias("human_label"), F.lit(l).alias("lexicon_label"), F.col(f"{h}_{l}").alias("posts"))
            for h, l in pairs
        ]
    )
    return counts.select(F.inline(rows))


def held_out(id_col: str = "post_id") -> Column:
    """Posts kept out of training: MD5 of the decimal id starts with e or f."""
    return F.substring(F.md5(F.col(id_col).cast("string")), 1, 1).isin("e", "f")


def _indexer(column: str, output: str) -> StringIndexerModel:
    """Numbers for the three ratings; as they are known, nothing is read to find them."""
    return StringIndexerModel.from_labels(sorted(SENTIMENTS), inputCol=column, outputCol=output)


def _features_pipeline(num_features: int) -> list:
    return [
        RegexTokenizer(inputCol="_text", outputCol="_words", pattern=r"[^\p{L}\p{N}#@+]+", toLowercase=True),
        NGram(n=2, inputCol="_words", outputCol="_bigrams"),
        HashingTF(inputCol="_words", outputCol="_tf_words", numFeatures=num_features),
        HashingTF(inputCol="_bigrams", outputCol="_tf_bigrams", numFeatures=num_features),
        _indexer("_lexicon", "_lexicon_ix"),
        OneHotEncoder(inputCol="_lexicon_ix", outputCol="_lexicon_vec", handleInvalid="keep"),
        VectorAssembler(inputCols=["_tf_words", "_tf_bigrams", "_lexicon_vec"], outputCol="_features"),
    ]


def _model_input(df: DataFrame) -> DataFrame:
    """Text features: the text itself and the lexicon's multi-line rating."""
    low = df.withColumn("_text", F.coalesce(lowered("text"), F.lit("")))
    return low.withColumn("_lexicon", sentiment(F.col("_text"), DEFAULT_LEXICON, multiline=True))


def train_sentiment_model(
    labelled: DataFrame, *, num_features: int = 1 << 12, reg: float = 0.003, standardize: bool = False
) -> PipelineModel:
    """Fit a multinomial logistic regression on hashed words and word pairs
    plus the lexicon's multi-line rating.

    ``labelled`` holds ``text`` and ``consensus``.  Hashing needs no
    vocabulary on the driver, so the feature space does not grow with data.
    Features are not standardised: a rare word would otherwise weigh as much
    as the lexicon's rating, which every post carries, and few labels would
    overfit.
    """
    lr = LogisticRegression(featuresCol="_features", labelCol="_label", family="multinomial",
                            regParam=reg, elasticNetParam=0.0, maxIter=50, standardization=standardize)
    pipeline = Pipeline(stages=[*_features_pipeline(num_features), _indexer("consensus", "_label"), lr])
    return pipeline.fit(_model_input(labelled))


def predict_sentiment(model: PipelineModel, posts: DataFrame) -> DataFrame:
    """``post_id, sentiment`` for each distinct post with text."""
    labels = model.stages[-2].labels
    distinct = posts.select("post_id", "text").where(F.col("text").isNotNull()).dropDuplicates(["post_id"])
    scored = model.transform(_model_input(distinct))
    names = F.array(*[F.lit(x) for x in labels])
    return scored.select("post_id", F.element_at(names, F.col("prediction").cast("int") + 1).alias("sentiment"))


def learned_sentiment(posts: DataFrame, post_labels: DataFrame) -> DataFrame:
    """Train on the consensus of posts outside the held-out set, rate all posts."""
    train = labelled_posts(posts, post_labels).where(~held_out())
    model = train_sentiment_model(train)
    return predict_sentiment(model, posts)
