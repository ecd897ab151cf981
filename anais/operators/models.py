"""Learned helpers for reviewers and editors, built on Spark ML.

* ``pair_match_model`` scores candidate name pairs with a logistic regression
  on order-free features of the two spellings, trained on past answers.
* ``theme_classifier`` predicts a record's theme from its title and abstract
  with TF-IDF features and multinomial logistic regression.

Training and scoring are distributed Spark ML stages; rows are split into
training and held-out sets by a hash, so the split is the same on every run
and every cluster.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, StopWordsRemover, VarianceThresholdSelector, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anais.functions.text import fold

PAIR_FEATURES = [
    "f_lev", "f_len_gap", "f_tok_jac", "f_bigram_jac", "f_first_eq", "f_last_eq",
    "f_word_gap", "f_prefix", "f_trigram_jac",
]


def _grams(c: Column, n: int) -> Column:
    padded = F.concat(F.lit(" "), c, F.lit(" "))
    return F.array_distinct(
        F.transform(F.sequence(F.lit(1), F.greatest(F.length(padded) - n + 1, F.lit(1))), lambda i: F.substring(padded, i, n))
    )


def _jac(a: Column, b: Column) -> Column:
    inter = F.size(F.array_intersect(a, b)).cast("double")
    union = F.size(F.array_union(a, b)).cast("double")
    return F.when(union > 0, inter / union).otherwise(F.lit(0.0))


def pair_features(df: DataFrame, a: str = "nome1", b: str = "nome2") -> DataFrame:
    """Order-free similarity features of two names; swapping them changes none."""
    # The folded names become columns first so the lambdas below read them
    # instead of re-folding the text for every character.
    df = df.select(
        "*",
        F.regexp_replace(fold(F.btrim(F.col(a), F.lit(" "))), r"\s+", " ").alias("_x"),
        F.regexp_replace(fold(F.btrim(F.col(b), F.lit(" "))), r"\s+", " ").alias("_y"),
    )
    x, y = F.col("_x"), F.col("_y")
    lx, ly = F.length(x), F.length(y)
    mx = F.greatest(lx, ly, F.lit(1)).cast("double")
    wx, wy = F.split(x, " "), F.split(y, " ")
    common = F.least(lx, ly)
    prefix = F.aggregate(
        F.sequence(F.lit(1), F.greatest(common, F.lit(1))),
        F.struct(F.lit(True).alias("go"), F.lit(0).alias("n")),
        lambda acc, i: F.when(
            acc["go"] & (i <= common) & (F.substring(x, i, 1) == F.substring(y, i, 1)),
            F.struct(F.lit(True).alias("go"), (acc["n"] + 1).alias("n")),
        ).otherwise(F.struct(F.lit(False).alias("go"), acc["n"].alias("n"))),
        lambda acc: acc["n"],
    )
    feats = {
        "f_lev": F.levenshtein(x, y).cast("double") / mx,
        "f_len_gap": F.abs(lx - ly).cast("double") / mx,
        "f_tok_jac": _jac(F.array_distinct(wx), F.array_distinct(wy)),
        "f_bigram_jac": _jac(_grams(x, 2), _grams(y, 2)),
        "f_trigram_jac": _jac(_grams(x, 3), _grams(y, 3)),
        "f_first_eq": (F.element_at(wx, 1) == F.element_at(wy, 1)).cast("double"),
        "f_last_eq": (F.element_at(wx, -1) == F.element_at(wy, -1)).cast("double"),
        "f_word_gap": F.abs(F.size(wx) - F.size(wy)).cast("double"),
        "f_prefix": prefix.cast("double") / mx,
    }
    return df.select("*", *[F.coalesce(v, F.lit(0.0)).alias(k) for k, v in feats.items()]).drop("_x", "_y")


def pair_labels(answers: DataFrame) -> DataFrame:
    """Labelled answers: '1' or '2' (trimmed) are matches, '0' non-matches."""
    u = F.btrim(F.col("usar"), F.lit(" "))
    lab = F.when(u.isin("1", "2"), F.lit(1.0)).when(u == "0", F.lit(0.0))
    return answers.select("nome1", "nome2", lab.alias("label")).filter(
        F.col("label").isNotNull() & F.col("nome1").isNotNull() & F.col("nome2").isNotNull()
    )


def pair_split(df: DataFrame, held_out_of: int = 4) -> Column:
    """True for the held-out share: a hash of the unordered, folded name pair."""
    a = fold(F.btrim(F.col("nome1"), F.lit(" ")))
    b = fold(F.btrim(F.col("nome2"), F.lit(" ")))
    return F.pmod(F.xxhash64(F.least(a, b), F.greatest(a, b)), F.lit(held_out_of)) == 0


def train_pair_model(labelled: DataFrame, max_iter: int = 30):
    """Fit the pair model on the training share of labelled answers.

    Each L-BFGS iteration is one pass over the training rows; nine features
    converge well within ``max_iter`` passes.
    """
    feats = pair_features(labelled)
    train = feats.filter(~pair_split(feats))
    asm = VectorAssembler(inputCols=PAIR_FEATURES, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=0.01)
    return Pipeline(stages=[asm, lr]).fit(train)


def match_probability(model) -> Column:
    """The probability of a match, from the fitted coefficients and the columns of ``pair_features``.

    A fitted model keeps its training session, which can't always be sent to tasks; a column can.
    """
    fitted = model.stages[-1]
    terms = [F.lit(float(w)) * F.col(f) for w, f in zip(fitted.coefficients, PAIR_FEATURES, strict=True)]
    score = sum(terms, F.lit(float(fitted.intercept)))
    return 1 / (1 + F.exp(-score))


def score_pairs(model, pairs: DataFrame) -> DataFrame:
    """(nome1, nome2, p_match) for each pair."""
    return pair_features(pairs).select("nome1", "nome2", match_probability(model).alias("p_match"))


def held_out_auc(model, labelled: DataFrame) -> float:
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    feats = pair_features(labelled)
    test = feats.filter(pair_split(feats)).select("label", match_probability(model).alias("p_match"))
    ev = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="p_match", metricName="areaUnderROC")
    return float(ev.evaluate(test))


def theme_labels(records: DataFrame) -> DataFrame:
    """Records with a theme; the label is the theme with case ignored."""
    t = F.btrim(F.col("temario"), F.lit(" "))
    return records.filter(t.isNotNull() & (t != "")).withColumn("theme_label", F.lower(t))


def theme_split(held_out_of: int = 5) -> Column:
    return F.pmod(F.xxhash64(F.col("codigo")), F.lit(held_out_of)) == 0


def word_counts(records: DataFrame, buckets: int = 1 << 16) -> DataFrame:
    """Add ``word_counts``: how often each word stands in the title, which counts twice, and the abstract.

    Every word counts except Portuguese stop words: words are hashed into ``buckets`` features,
    so the width is fixed and no vocabulary is gathered. Records that have their counts stay as
    they are, so a caller can store them and split the texts once for training and prediction.
    """
    if "word_counts" in records.columns:
        return records
    text = F.lower(F.concat_ws(" ", F.col("titulo"), F.col("titulo"), F.col("resumo")))
    ignored = ["", *StopWordsRemover.loadDefaultStopWords("portuguese")]
    words = F.filter(F.split(text, r"[^\p{L}\p{N}]+"), lambda w: ~w.isin(ignored))
    hashed = HashingTF(inputCol="_words", outputCol="word_counts", numFeatures=buckets)
    return hashed.transform(records.withColumn("_words", words)).drop("_words")


def train_theme_model(labelled: DataFrame, max_iter: int = 30):
    """Fit TF-IDF + multinomial logistic regression; returns (labels, model).

    Each L-BFGS iteration is one distributed pass over the cached training vectors; held-out
    accuracy settles well before ``max_iter`` passes.
    """
    from pyspark.ml.feature import StringIndexer

    # Dealt evenly, because every pass waits for the task with the most vectors.
    tasks = 4 * labelled.sparkSession.sparkContext.defaultParallelism
    train = word_counts(labelled).filter(~theme_split()).select("codigo", "theme_label", "word_counts").repartition(tasks, "codigo")
    indexer = StringIndexer(inputCol="theme_label", outputCol="label").fit(labelled.filter(~theme_split()))
    stages = [
        IDF(inputCol="word_counts", outputCol="_weighted"),
        # Without the features that no training text has, a pass is as wide as the vocabulary.
        VarianceThresholdSelector(featuresCol="_weighted", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=0.001, family="multinomial"),
    ]
    return list(indexer.labels), Pipeline(stages=stages).fit(indexer.transform(train))


def _predicted_label(labels: list[str]) -> Column:
    label_arr = F.array(*[F.lit(x) for x in labels])
    return F.element_at(label_arr, F.col("prediction").cast("int") + 1)


def predict_themes(trained, records: DataFrame, spellings: DataFrame) -> DataFrame:
    """(codigo, predicted): the predicted theme in its most frequent spelling."""
    labels, model = trained
    scored = model.transform(word_counts(records))
    pred = scored.select("codigo", _predicted_label(labels).alias("theme_label"))
    # One row per theme label, no more rows than the model has classes, and the
    # fitted model already holds one coefficient row per class.
    return pred.join(F.broadcast(spellings), "theme_label", "left").select("codigo", F.col("spelling").alias("predicted"))


def theme_spellings(labelled: DataFrame) -> DataFrame:
    """Most frequent written form of each theme label (ties: the greater text)."""
    t = F.btrim(F.col("temario"), F.lit(" "))
    g = labelled.groupBy("theme_label", t.alias("spelling")).agg(F.count(F.lit(1)).alias("n"))
    best = g.groupBy("theme_label").agg(F.max(F.struct("n", F.col("spelling"))).alias("b"))
    return best.select("theme_label", F.col("b.spelling").alias("spelling"))


def held_out_accuracy(trained, labelled: DataFrame) -> tuple[float, float]:
    """(accuracy, accuracy of always predicting the commonest theme) on the held-out share."""
    labels, model = trained
    test = word_counts(labelled).filter(theme_split())
    pred = model.transform(test).select("theme_label", _predicted_label(labels).alias("p"))
    acc = pred.select(F.avg((F.col("p") == F.col("theme_label")).cast("double"))).first()[0]
    base = test.select(F.avg((F.col("theme_label") == F.lit(labels[0])).cast("double"))).first()[0]
    return float(acc or 0.0), float(base or 0.0)
