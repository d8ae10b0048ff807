"""Licence notice detection with a paragraph classifier, using only DataFrame functions and MLlib.

A multinomial logistic regression on sparse word unigrams and bigrams predicts each paragraph's licence
family. The probability of the unknown class is calibrated on held-out examples, and a prediction is
confirmed only if the paragraph also contains most of one of that family's templates.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hemline.llm import licence_texts
from hemline.llm.licence_texts import UNKNOWN
from hemline.llm.sampling import sample_keys
from hemline.llm.text import create_constant_table, ngrams
from hemline.operators.joins import LookupTable
from hemline.runtime import cached, materialize, create_scratch_folder

# A paragraph ends at a blank line, or at a line break after a sentence. Wrapped lines stay together.
_PARAGRAPH_BREAK = r"\n(?:\s*\n|(?<=[.!?]\n)|(?<=[.!?]\r\n))"
# Stop words alone never account for half of a template, so the pre-filter can ignore them.
_STOP_WORDS = frozenset(
    "a and are as by for in is it of or that the this to with be".split()
)
_EXAMPLES_PER_FAMILY = 240
_TRAINING_TASKS = 4


@dataclass(frozen=True)
class LicenceClassifier:
    """Fitted licence classifier. Class 0 is the unknown class, and ``families`` lists the classes from 1 onwards."""

    model: PipelineModel
    families: list[str]
    calibration: tuple[float, float]
    telling_words: list[str]
    templates: LookupTable

    def classify(self, paragraphs: DataFrame, min_similarity: float = 0.8) -> DataFrame:
        """Classify each paragraph from its ``words`` column.

        Adds ``family``, its ``probability``, ``p_unknown``, ``similarity`` and ``confirmed``. ``family`` is
        ``unknown`` unless ``p_unknown`` is below 0.5. ``similarity`` is the fraction of a template's n-grams
        present in the paragraph, for the best-matching template of the predicted family.
        """
        slope, intercept = self.calibration
        p_unknown = 1 / (1 + F.exp(slope * _known_log_odds() + intercept))
        known_probs = F.slice("classes", 2, len(self.families))
        is_known = F.col("p_unknown") < 0.5
        top_family = F.element_at(
            F.lit(self.families),
            F.array_position(known_probs, F.array_max(known_probs)).cast("int"),
        )
        conditional_prob = F.try_divide(
            F.array_max(known_probs),
            F.aggregate(known_probs, F.lit(0.0), lambda acc, p: acc + p),
        )
        predictions = (
            _predict_probabilities(
                self.model,
                paragraphs.select(
                    F.struct("*").alias("row"), _extract_ngrams(F.col("words"))
                ),
            )
            .withColumn("p_unknown", p_unknown)
            .withColumn("family", F.when(is_known, top_family).otherwise(UNKNOWN))
            .withColumn(
                "probability",
                F.when(is_known, (1 - F.col("p_unknown")) * conditional_prob).otherwise(
                    F.col("p_unknown")
                ),
            )
        )
        added_cols = ["family", "probability", "p_unknown", "similarity", "confirmed"]
        return (
            self.templates.join(predictions, "left")
            .withColumn("similarity", _max_template_similarity(F.col("templates")))
            .withColumn(
                "confirmed",
                F.coalesce(F.col("similarity") >= min_similarity, F.lit(False)),
            )
            .select(
                *(
                    F.col("row")[name].alias(name)
                    for name in paragraphs.columns
                    if name not in added_cols
                ),
                *added_cols,
            )
        )

    def find_notices(
        self, documents: DataFrame, min_similarity: float = 0.8
    ) -> DataFrame:
        """Return the confirmed notice paragraphs, with columns from :func:`split_paragraphs` and :meth:`classify`.

        Paragraphs that share only stop words with the templates cannot be confirmed, so they are filtered
        out before inference. No shuffle is required.
        """
        if min_similarity < 0.5:
            raise ValueError(
                "A template comparison needs a similarity of at least 0.5."
            )
        candidates = split_paragraphs(documents).filter(
            F.exists("words", lambda word: word.isin(self.telling_words))
        )
        return (
            self.classify(candidates, min_similarity)
            .filter("confirmed")
            .drop("words", "confirmed")
        )


def scan_licences(
    documents: DataFrame, classifier: LicenceClassifier, min_similarity: float = 0.8
) -> DataFrame:
    """Summarise the licence notices for each row of ``documents`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``licence``, ``families`` and ``n_notices``, followed by the ``probability``,
    ``similarity`` and ``paragraph`` index of the most probable notice. Ties go to the earlier paragraph.
    ``licence`` is that notice's family, or ``unknown`` if there are no notices. ``families`` is a sorted,
    comma-separated list of all detected families.

    Null and empty texts have no notices. Rows with the same id, including null, share their notices.
    Other columns are ignored.
    """
    best_notice = F.min(
        F.struct(
            -F.col("probability"), "paragraph", "family", "probability", "similarity"
        )
    )
    notices = classifier.find_notices(documents, min_similarity).groupBy("doc_id")
    notices = notices.agg(
        best_notice.alias("best"),
        F.collect_set("family").alias("families"),
        F.count("*").alias("notices"),
    )
    return (
        LookupTable(notices, ["doc_id"])
        .join(documents.select("doc_id"), "left")
        .selectExpr(
            "doc_id",
            f"coalesce(best.family, '{UNKNOWN}') AS licence",
            "concat_ws(',', array_sort(families)) AS families",
            "coalesce(notices, 0) AS n_notices",
            *("best.probability", "best.similarity", "best.paragraph"),
        )
    )


def split_paragraphs(documents: DataFrame) -> DataFrame:
    """Return one row per paragraph: ``doc_id``, zero-based ``paragraph`` index, ``text`` and lower-case ``words``."""
    paragraphs = documents.select(
        "doc_id",
        F.posexplode(F.split("text", _PARAGRAPH_BREAK)).alias("paragraph", "text"),
    )
    return paragraphs.withColumn("words", _tokenize(F.col("text")))


def train_licence_classifier(
    documents: DataFrame,
    templates: Iterable[tuple[str, str]] | None = None,
    corpus_paragraphs: int = 1000,
    seed: int = 42,
) -> LicenceClassifier:
    """Fit a classifier on the ``(family, text)`` pairs in ``templates``, defaulting to those in :mod:`licence_texts`.

    Templates are augmented with word dropout and by prepending background text. The background text and
    additional negative examples come from a hash-based sample of at most ``corpus_paragraphs`` paragraphs
    of ``documents``. A quarter of the examples are held out to calibrate the unknown class (Platt, 1999).
    """
    rows = [
        {"family": family, "text": text}
        for family, text in templates or licence_texts.templates()
    ]
    families = sorted({row["family"] for row in rows} - {UNKNOWN})
    template_df = create_constant_table(
        documents.sparkSession, rows, "family: string, text: string"
    )
    template_df = template_df.withColumn("words", _tokenize(F.col("text"))).select(
        "*", _extract_ngrams(F.col("words"))
    )
    vocabulary = sorted(
        ngram
        for (ngram,) in template_df.select(F.explode("grams")).distinct().collect()
    )
    known_templates = template_df.filter(F.col("family") != UNKNOWN)
    keywords = {
        word
        for (word,) in known_templates.select(F.explode("words")).distinct().collect()
    } - _STOP_WORDS

    background_df = materialize(
        _sample_background_paragraphs(
            documents, known_templates, corpus_paragraphs, seed
        )
    )
    examples = _augment_templates(template_df, background_df, seed).union(
        background_df.select(F.lit(UNKNOWN), "words", F.xxhash64("words"))
    )
    label = (
        F.array_position(F.lit(families), F.col("family")).cast("double").alias("label")
    )
    examples = examples.select(
        label,
        _extract_ngrams(F.col("words")),
        (F.pmod("draw", F.lit(4)) == 0).alias("held_out"),
    )
    with cached(materialize(examples).coalesce(_TRAINING_TASKS)) as examples:
        vectorizer = CountVectorizerModel.from_vocabulary(
            vocabulary, "grams", "features", binary=True
        )
        estimator = LogisticRegression(
            family="multinomial", regParam=1e-4, standardization=False, maxIter=40
        )
        # Save and reload the model to drop its training summary, which would pull the session into every task closure.
        model_path = (
            f"{create_scratch_folder(documents.sparkSession, 'licences').path}/model"
        )
        estimator.fit(vectorizer.transform(examples.filter("NOT held_out"))).save(
            model_path
        )
        model = PipelineModel([vectorizer, LogisticRegressionModel.load(model_path)])
        calibration = _calibrate(
            _predict_probabilities(model, examples.filter("held_out"))
        )
    template_lookup = LookupTable(
        known_templates.groupBy("family").agg(
            F.collect_list("grams").alias("templates")
        ),
        ["family"],
    )
    return LicenceClassifier(
        model, families, calibration, sorted(keywords), template_lookup
    )


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(
        F.replace(F.lower(text), F.lit("licence"), F.lit("license")),
        F.lit(r"[\p{L}\d]+"),
        0,
    )


def _extract_ngrams(words: Column) -> Column:
    return F.array_union(words, ngrams(words, 2)).alias("grams")


def _max_template_similarity(templates: Column) -> Column:
    return F.array_max(
        F.transform(
            templates,
            lambda template: F.size(F.array_intersect("grams", template))
            / F.size(template),
        )
    )


def _predict_probabilities(model: PipelineModel, df: DataFrame) -> DataFrame:
    return model.transform(df).select(
        *df.columns, vector_to_array(F.col("probability")).alias("classes")
    )


def _known_log_odds() -> Column:
    p_unknown = F.col("classes")[0]
    return F.log((1 - p_unknown + 1e-9) / (p_unknown + 1e-9))


def _calibrate(held_out_df: DataFrame) -> tuple[float, float]:
    """Fit Platt scaling to the model's log odds of a known family and return the slope and intercept."""
    calibration_df = held_out_df.select(
        array_to_vector(F.array(_known_log_odds())), F.sign("label")
    ).toDF("features", "label")
    model = LogisticRegression(regParam=1e-3, standardization=False, maxIter=15).fit(
        calibration_df
    )
    return float(model.coefficients[0]), model.intercept


def _sample_background_paragraphs(
    documents: DataFrame, known_templates: DataFrame, sample_size: int, seed: int
) -> DataFrame:
    """Sample paragraphs, excluding those that contain at least half the n-grams of any known template.

    Returns ``words`` and a zero-based ``slot`` index.
    """
    doc_ids = sample_keys(documents.select("doc_id"), sample_size, seed)
    paragraphs = split_paragraphs(
        documents.join(F.broadcast(doc_ids), "doc_id", "left_semi")
    ).select("words")
    sample_df = materialize(
        paragraphs.distinct().orderBy(F.xxhash64("words")).limit(sample_size)
    )
    postings = known_templates.select(
        "text", F.size("grams").alias("size"), F.explode("grams").alias("gram")
    )
    matches = sample_df.select(
        "words", F.explode(_extract_ngrams(F.col("words"))).alias("gram")
    ).join(F.broadcast(postings), "gram")
    notices = (
        matches.groupBy("words", "text", "size")
        .count()
        .filter("2 * count >= size")
        .select("words")
        .distinct()
    )
    slot = F.row_number().over(Window.orderBy(F.xxhash64("words"))) - 1
    return sample_df.join(F.broadcast(notices), "words", "left_anti").withColumn(
        "slot", slot
    )


def _augment_templates(
    templates: DataFrame, background_df: DataFrame, seed: int
) -> DataFrame:
    """Generate class-balanced template variants with ``family``, ``words`` and a pseudo-random ``draw``."""
    n_copies = F.greatest(
        F.ceil(_EXAMPLES_PER_FAMILY / F.count("*").over(Window.partitionBy("family"))),
        F.lit(6),
    )
    variants = templates.withColumn("copies", n_copies).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )
    variants = variants.withColumn("draw", F.xxhash64(F.lit(seed), "text", "copy"))
    # About half of the variants match no slot in the left join, so they get no background text.
    joined_df = variants.withColumn(
        "slot", F.pmod(F.xxhash64("draw"), F.lit(2 * background_df.count() + 1))
    )
    joined_df = joined_df.join(
        F.broadcast(background_df.withColumnRenamed("words", "before")), "slot", "left"
    )
    # Skip word dropout for short templates, where any word could be the one that identifies the licence.
    retained_words = F.filter(
        "words",
        lambda _, i: (F.size("words") < 30)
        | (F.pmod(F.xxhash64("draw", i), F.lit(12)) > 0),
    )
    return joined_df.select(
        "family",
        F.concat(F.coalesce("before", F.array()), retained_words).alias("words"),
        "draw",
    )
