"""Document quality filtering by perplexity, using a Kneser-Ney model trained on trusted text."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemline.llm.kneser_ney import train_kneser_ney
from hemline.llm.sampling import sample_keys
from hemline.operators.joins import LookupTable
from hemline.runtime import materialize


@dataclass(frozen=True)
class QualitySettings:
    """Settings for model training and per-language perplexity cutoffs.

    The model is trained on distinct trusted texts sampled in hash order, up to ``sample_texts`` texts and
    ``sample_bytes`` in total. A quarter of the trusted texts is always held out.

    A language's cutoff is the larger of two perplexity quantiles: ``corpus_quantile`` over all its
    documents, and ``trusted_quantile`` over its trusted documents not used in training. The first protects
    languages with few labels, and the second avoids over-filtering a clean corpus. To stop one rare word
    from rejecting a short text, each is smoothed with ``prior_words`` extra words at its language's median
    perplexity before the cutoff is applied.
    """

    order: int = 3
    sample_texts: int = 10_000
    sample_bytes: int = 6 * 2**20
    corpus_quantile: float = 0.8
    trusted_quantile: float = 0.995
    prior_words: int = 5


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> DataFrame:
    """Score each row of ``documents`` (``doc_id``, ``lang``, ``text``) and flag whether to keep it.

    Returns ``doc_id``, ``lang``, ``n_words``, ``perplexity``, the language's ``cutoff`` and ``keep``.

    A document is trusted if all its non-null qualities in ``labels`` (``doc_id``, ``quality``) equal 1.
    Quantiles are exact, computed on log10 perplexities rounded to three decimals. The cutoff is inclusive.

    Texts without words, including nulls, are rejected and excluded from the quantiles. Null is treated as
    its own language. A language with no held-out trusted text has a null cutoff, and all its texts with
    words are kept. Duplicate rows are preserved and each one is counted. Other columns are ignored.
    """
    return _score_and_flag_documents(documents, labels, settings).drop("text_hash")


def drop_low_quality(
    documents: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> DataFrame:
    """Return the rows kept by :func:`score_quality`, unchanged."""
    join_keys = ["doc_id", "lang", "text_hash"]
    rejected = LookupTable(
        _score_and_flag_documents(documents, labels, settings)
        .filter("NOT keep")
        .select(join_keys)
        .distinct(),
        join_keys,
    )
    keyed_docs = documents.select(
        "doc_id", "lang", _text_hash(), F.struct("*").alias("row")
    )
    return rejected.join(keyed_docs, "left_anti").select("row.*")


def _text_hash() -> Column:
    return F.xxhash64("text").alias("text_hash")


def _score_and_flag_documents(
    documents: DataFrame, labels: DataFrame, settings: QualitySettings
) -> DataFrame:
    doc_labels = (
        labels.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.expr("every(quality = 1) AS trusted"))
    )
    trusted_ids = LookupTable(doc_labels.filter("trusted"), ["doc_id"])
    texts = documents.select("doc_id", "lang", "text", _text_hash())
    text_sizes = texts.select(
        "doc_id", "text_hash", F.octet_length("text").alias("bytes")
    )
    is_training = _in_training_sample(
        trusted_ids.join(text_sizes, "left_semi"), settings
    )
    model = train_kneser_ney(
        texts.filter(is_training).select("text").distinct(), settings.order
    )

    scored = model.score(texts, ["doc_id", "lang", "text_hash"])
    scored = materialize(
        scored.withColumn("level", F.round(F.log10("perplexity"), 3)), as_table=True
    )
    # An exact percentile stores one counter per distinct value; rounding limits these to a few thousand.
    corpus_cutoff = F.percentile("level", settings.corpus_quantile)
    trusted_cutoff = F.percentile(
        F.when(F.col("trusted") & ~is_training, F.col("level")),
        settings.trusted_quantile,
    )
    cutoff = F.when(
        trusted_cutoff.isNotNull(), F.greatest(corpus_cutoff, trusted_cutoff)
    )
    by_language = trusted_ids.join(scored.filter("n_words > 0"), "left").groupBy("lang")
    cutoffs = by_language.agg(cutoff.alias("cut"), F.median("level").alias("usual"))
    within_cutoff = (
        f"(level - cut) * (n_words + 1) <= (cut - usual) * {settings.prior_words}"
    )
    return (
        LookupTable(cutoffs, ["lang"])
        .join(scored, "left")
        .selectExpr(
            *("doc_id", "lang", "text_hash", "n_words", "perplexity"),
            "pow(10, cut) AS cutoff",
            f"n_words > 0 AND coalesce({within_cutoff}, true) AS keep",
        )
    )


def _in_training_sample(trusted_sizes: DataFrame, settings: QualitySettings) -> Column:
    """Sample trusted texts (``text_hash``, ``bytes``) for training and return a predicate matching their hashes."""
    eligible = trusted_sizes.filter("bytes > 0 AND pmod(text_hash, 4) > 0").select(
        "text_hash", "bytes"
    )
    hash_literals = []
    remaining_bytes = settings.sample_bytes
    for text_hash, size in sample_keys(
        materialize(eligible, as_table=True), settings.sample_texts
    ).collect():
        if size <= remaining_bytes:
            hash_literals.append(f"{text_hash}L")
            remaining_bytes -= size
    return (
        F.expr(f"text_hash IN ({', '.join(hash_literals)})")
        if hash_literals
        else F.lit(False)
    )
