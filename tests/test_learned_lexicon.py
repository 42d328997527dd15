"""The learned stem lexicon rates held-out posts better than the default one."""

import os

from pyspark.sql import functions as F

from keyword_pulse.functions.lexicon import DEFAULT_LEXICON, Lexicon, sentiment
from keyword_pulse.operators.labels import held_out, labelled_posts
from keyword_pulse.operators.learned_lexicon import choose_stems, learn_stem_lexicon
from tests.conftest import data_root


def test_learned_stems_beat_the_default_ones(spark):
    posts, judged = (spark.read.parquet(os.path.join(data_root(), "sf0.1", f"{t}.parquet")) for t in ("feed_posts", "post_labels"))
    rows = [(r.polarity, r.stem) for r in learn_stem_lexicon(posts, judged).collect()]
    stems = [s for _, s in rows]
    assert len(set(stems)) == len(stems) and all(s and s == s.lower() for s in stems) and {p for p, _ in rows} == {"positive", "negative"}
    learned = Lexicon(*(tuple(s for p, s in rows if p == polarity) for polarity in ("positive", "negative")))
    test = labelled_posts(posts, judged).where(held_out())
    right = [F.count_if(sentiment(F.lower("text"), lexicon) == F.col("consensus")).alias(name) for name, lexicon in (("default", DEFAULT_LEXICON), ("learned", learned))]
    found = test.agg(F.count("*").alias("posts"), *right).first()
    assert found.posts >= 500 and found.learned > found.default


def test_misleading_stems_go_and_new_ones_come():
    """The texts are made up for the test."""
    texts = [f"{word} number {i}" for i in range(40) for word in ("harmony", "grim weather", "bad luck", "plain")]
    learned = choose_stems(texts, ["positive", "negative", "negative", "neutral"] * 40)
    rated = ["positive" if any(s in t for s in learned.positive) else "negative" if any(s in t for s in learned.negative) else "neutral" for t in texts]
    assert rated == ["positive", "negative", "negative", "neutral"] * 40


def test_no_labels(spark):
    posts = spark.createDataFrame([], "post_id long, text string")
    judged = spark.createDataFrame([], "post_id long, annotator_id long, label_id long, labeled_at timestamp, label string")
    assert learn_stem_lexicon(posts, judged).count() == len(DEFAULT_LEXICON.positive) + len(DEFAULT_LEXICON.negative)
