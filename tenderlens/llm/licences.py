"""Detect licence notices with a trained paragraph classifier.

A multinomial logistic regression over unigrams and bigrams predicts each paragraph's licence family, or
``UNKNOWN``. Its probabilities are calibrated on held-out paragraphs. A prediction is confirmed only if the
paragraph also contains most of one of that family's templates.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.llm.expressions import let, find_matches
from tenderlens.llm.licence_texts import NEGATIVE_EXAMPLES, TEMPLATES
from tenderlens.llm.rows import ROW_KEY, select_documents, literal_table
from tenderlens.sources.scratch import materialize

UNKNOWN = "unknown"
# A paragraph ends at a blank line or a line that ends a sentence. Other newlines are treated as line wrapping.
PARAGRAPH_BREAK = r"\n(?:(?:[ \t\r]*+\n)++|(?<=[.!?]\r?\n))"
# Words too common to be informative. "by" is excluded because it appears in licence names.
STOP_WORDS = (
    "a an and are as at be for from in is it of on or that the this to was with".split()
)

_TEMPERATURES = [0.4, 0.5, 0.65, 0.8, 1.0, 1.25, 1.6, 2.0, 3.0]
_UNKNOWN_SHIFTS = [step / 2 for step in range(-6, 7)]

Templates = Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class LicenceModel:
    """A calibrated classifier. ``UNKNOWN`` is the first family; each n-gram has one weight per family."""

    families: list[str]
    intercepts: list[float]
    weights: dict[str, list[float]]


def generate_example_paragraphs(
    spark: SparkSession, templates: Templates = TEMPLATES, variants: int = 12
) -> DataFrame:
    """Generate ``(family, text)`` rows with ``variants`` augmented copies of each template and negative example.

    Variants have words dropped pseudo-randomly, and every second variant has an unrelated sentence appended.
    Single words and texts with no known words are added as ``UNKNOWN``.
    """
    positives = [
        (family, text) for family, texts in templates.items() for text in texts
    ]
    negatives = [(UNKNOWN, text) for text in (*NEGATIVE_EXAMPLES, *[""] * 10)]
    originals_df = literal_table(
        spark, positives + negatives, "family string, text string"
    )
    df = originals_df.withColumn(
        "variant", F.explode(F.sequence(F.lit(1), F.lit(variants)))
    )
    tokens = F.filter(
        F.split("text", " "),
        lambda word, i: F.pmod(F.xxhash64("text", "variant", i), 16) > 0,
    )
    suffix_index = F.pmod(F.hash("text", "variant"), len(NEGATIVE_EXAMPLES))
    suffix = F.when(
        F.col("variant") % 2 == 0, F.lit(list(NEGATIVE_EXAMPLES))[suffix_index]
    )
    single_word_rows = sorted(
        {
            (UNKNOWN, word)
            for _, text in positives
            for word in text.split()
            if word.isalpha()
        }
    )
    return df.select(
        "family",
        F.concat_ws(" ", tokens, suffix, F.col("variant").cast("string")).alias("text"),
    ).union(literal_table(spark, single_word_rows, "family string, text string"))


def train_model(
    examples_df: DataFrame, max_examples: int = 50_000, max_features: int = 20_000
) -> LicenceModel:
    """Fit the classifier on ``(family, text)`` rows, treating a null family as ``UNKNOWN``.

    Uses at most ``max_examples`` rows, sampled by hash, and the ``max_features`` most frequent n-grams.
    A fifth of the rows is held out to tune the temperature and the logit shift of the unknown class.
    """
    family = F.coalesce("family", F.lit(UNKNOWN)).alias("family")
    ngrams = _extract_ngrams(F.coalesce("text", F.lit(""))).alias("grams")
    sample_df = (
        examples_df.withColumn("lot", F.xxhash64("family", "text"))
        .orderBy("lot")
        .limit(max_examples)
    )
    sample_df = materialize(
        sample_df.select(family, ngrams, (F.pmod("lot", 5) == 0).alias("held_out"))
    )
    train_df = sample_df.filter("NOT held_out")
    families = [
        UNKNOWN,
        *sorted(set(train_df.agg(F.collect_set("family")).first()[0]) - {UNKNOWN}),
    ]
    counts_df = (
        train_df.select(F.explode("grams").alias("gram")).groupBy("gram").count()
    )
    vocabulary = [
        row.gram
        for row in counts_df.orderBy(F.desc("count"), "gram")
        .limit(max_features)
        .collect()
    ]
    if len(families) < 2 or not vocabulary:
        raise ValueError(
            "The examples must include paragraphs of at least one family of licences"
        )

    vectoriser = CountVectorizerModel.from_vocabulary(vocabulary, "grams", "features")
    labelled_df = vectoriser.transform(sample_df.filter(F.col("family").isin(families)))
    labelled_df = labelled_df.withColumn(
        "label", (F.array_position(F.lit(families), F.col("family")) - 1).cast("int")
    )
    estimator = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=40
    )
    model = estimator.fit(labelled_df.filter("NOT held_out"))
    holdout_df = model.transform(labelled_df.filter("held_out"))
    temperature, shift = _calibrate(
        holdout_df.select("label", vector_to_array("rawPrediction").alias("scores"))
    )

    intercepts = [float(value) / temperature for value in model.interceptVector]
    intercepts[0] += shift
    weights = (model.coefficientMatrix.toArray().T / temperature).round(4).tolist()
    return LicenceModel(families, intercepts, dict(zip(vocabulary, weights)))


def classify_paragraphs(
    docs_df: DataFrame,
    model: LicenceModel,
    templates: Templates = TEMPLATES,
    min_probability: float = 0.5,
    min_similarity: float = 0.7,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the paragraphs, indexed from 0, assigned to a licence ``family`` with at least ``min_probability``.

    ``similarity`` is the fraction of n-grams in the family's closest ``template`` that appear in the paragraph.
    A prediction is ``confirmed`` when this is at least ``min_similarity``. Case, punctuation and version numbers
    are ignored. A paragraph with no in-vocabulary n-gram is unknown, and identical rows are deduplicated.
    """
    spark = docs_df.sparkSession
    # Both broadcasts are bounded by the model size: at most ``max_features`` n-grams, plus the templates.
    entries = [
        (ngram, feature_id, weights)
        for feature_id, (ngram, weights) in enumerate(model.weights.items())
    ]
    vocabulary_df = materialize(
        literal_table(spark, entries, "gram string, feature int, weights array<double>")
    )
    features_df = F.broadcast(vocabulary_df.select("gram", "feature"))

    paragraph_keys = ["doc_id", ROW_KEY, "paragraph"]
    logits = [
        F.sum(F.col("weights")[i]) + intercept
        for i, intercept in enumerate(model.intercepts)
    ]
    scored_df = (
        select_documents(docs_df, id_column, text_column)
        .select(
            "doc_id",
            ROW_KEY,
            F.posexplode(F.split("text", PARAGRAPH_BREAK)).alias("paragraph", "text"),
        )
        .select(
            *paragraph_keys, F.explode(_extract_ngrams(F.col("text"))).alias("gram")
        )
        .join(features_df, "gram")
        .groupBy(*paragraph_keys)
        .agg(F.sort_array(F.collect_set("feature")).alias("features"))
        .select(*paragraph_keys, F.explode("features").alias("feature"))
        .join(F.broadcast(vocabulary_df.select("feature", "weights")), "feature")
        .groupBy(*paragraph_keys)
        .agg(
            F.array(*logits).alias("scores"),
            F.collect_list("feature").alias("features"),
        )
    )
    max_score = F.array_max("scores")
    predicted_df = scored_df.select(
        *paragraph_keys,
        "features",
        F.element_at(
            F.lit(model.families), F.array_position("scores", max_score).cast("int")
        ).alias("family"),
        F.round(F.exp(max_score - _log_sum_exp(F.col("scores"))), 6).alias(
            "probability"
        ),
    ).filter((F.col("family") != UNKNOWN) & (F.col("probability") >= min_probability))

    def score_template(template: Column) -> Column:
        similarity = (
            F.size(F.array_intersect(template.features, "features")) / template.grams
        )
        return F.struct(
            similarity.alias("similarity"),
            template.grams,
            template.text.alias("template"),
        )

    joined_df = predicted_df.join(
        F.broadcast(_build_family_templates(spark, templates, features_df)),
        "family",
        "left",
    )
    return joined_df.withColumn(
        "closest", F.array_max(F.transform("templates", score_template))
    ).select(
        *paragraph_keys,
        "family",
        "probability",
        "closest.template",
        "closest.similarity",
        F.coalesce(F.col("closest.similarity") >= min_similarity, F.lit(False)).alias(
            "confirmed"
        ),
    )


def scan_documents(
    docs_df: DataFrame,
    model: LicenceModel,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options,
) -> DataFrame:
    """Return each document's sorted confirmed ``families`` and all ``findings`` from :func:`classify_paragraphs`.

    ``licence`` is the most probable confirmed family, with ties broken by the earliest paragraph. It is
    ``UNKNOWN`` when no family is confirmed, including for null and empty texts.
    """
    paragraphs_df = classify_paragraphs(
        docs_df, model, id_column=id_column, text_column=text_column, **options
    )
    finding = F.struct(*paragraphs_df.drop("doc_id", ROW_KEY).columns)
    confirmed_finding = F.when(
        F.col("confirmed"), F.struct(-F.col("probability"), "paragraph", "family")
    )
    findings_df = paragraphs_df.groupBy(ROW_KEY).agg(
        F.min(confirmed_finding).family.alias("licence"),
        F.sort_array(F.collect_set(confirmed_finding.family)).alias("families"),
        F.sort_array(F.collect_list(finding)).alias("findings"),
    )
    return (
        select_documents(docs_df, id_column, text_column)
        .join(findings_df, ROW_KEY, "left")
        .select(
            "doc_id",
            F.coalesce("licence", F.lit(UNKNOWN)).alias("licence"),
            *(
                F.coalesce(name, F.array()).alias(name)
                for name in ("families", "findings")
            ),
        )
    )


def _extract_ngrams(text: Column) -> Column:
    """Return the distinct unigrams and bigrams after removing stop words and numbers."""

    def add_bigrams(tokens: Column) -> Column:
        # The last token has no successor, so it just repeats its unigram.
        bigrams = F.transform(
            tokens, lambda token, i: F.concat_ws(" ", token, F.get(tokens, i + 1))
        )
        return F.array_union(tokens, bigrams)

    normalised = F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))
    return let(
        F.filter(
            find_matches(normalised, r"\p{L}[\p{L}0-9]*"),
            lambda word: ~word.isin(STOP_WORDS),
        ),
        add_bigrams,
    )


def _build_family_templates(
    spark: SparkSession, templates: Templates, features_df: DataFrame
) -> DataFrame:
    """Build one row per family listing its ``templates``, each with its text, n-gram count and feature IDs."""
    rows = [
        (family, text)
        for family, texts in templates.items()
        for text in dict.fromkeys(texts)
    ]
    return (
        literal_table(spark, rows, "family string, text string")
        .withColumn("gram", F.explode(_extract_ngrams(F.col("text"))))
        .join(features_df, "gram", "left")
        .groupBy("family", "text")
        .agg(F.count("*").alias("grams"), F.collect_list("feature").alias("features"))
        .groupBy("family")
        .agg(F.collect_list(F.struct("text", "grams", "features")).alias("templates"))
    )


def _calibrate(holdout_df: DataFrame) -> tuple[float, float]:
    """Grid search for the temperature and unknown-class shift that minimise log loss on ``(label, scores)`` rows."""
    grid_df = holdout_df.withColumn("temperature", F.explode(F.lit(_TEMPERATURES)))
    grid_df = grid_df.withColumn("shift", F.explode(F.lit(_UNKNOWN_SHIFTS)))
    adjusted_scores = F.expr(
        "transform(scores, (score, at) -> score / temperature + if(at = 0, shift, 0))"
    )
    loss = let(
        adjusted_scores, lambda scores: _log_sum_exp(scores) - scores[F.col("label")]
    )
    losses_df = grid_df.groupBy("temperature", "shift").agg(
        F.round(F.avg(loss), 9).alias("loss")
    )
    best_params = losses_df.orderBy("loss", "temperature", "shift").first()
    return (best_params.temperature, best_params.shift) if best_params else (1.0, 0.0)


def _log_sum_exp(scores: Column) -> Column:
    def compute_shifted(max_score: Column) -> Column:
        return max_score + F.log(
            F.aggregate(
                scores, F.lit(0.0), lambda acc, score: acc + F.exp(score - max_score)
            )
        )

    return let(F.array_max(scores), compute_shifted)
