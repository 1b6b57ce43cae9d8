"""Review sentiment classifiers built from MLlib stages.

Tokens are the review lowercased and split on whitespace with empty pieces
dropped (``RegexTokenizer`` with gaps), after a null review becomes ``''``.
Probabilities are returned as a plain double column (probability of label 1).
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import (CountVectorizerModel, HashingTF, RegexTokenizer, SQLTransformer, StringIndexer,
                                VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel, ParamGridBuilder
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 1 << 18  # of hashed terms, and the longest ranked vocabulary


def null_text_to_empty(text_col: str, out_col: str = "_text") -> SQLTransformer:
    """A stage that copies the text column with null replaced by ''."""
    return SQLTransformer(statement=f"SELECT *, coalesce(`{text_col}`, '') AS `{out_col}` FROM __THIS__")


def whitespace_tokenizer(in_col: str = "_text", out_col: str = "tokens") -> RegexTokenizer:
    """Lowercase, split at whitespace runs, drop empty tokens; punctuation is kept."""
    return RegexTokenizer(inputCol=in_col, outputCol=out_col, pattern=r"\s+", gaps=True,
                          minTokenLength=1, toLowercase=True)


def unpenalised_logistic(features: str = "features", label: str = "label", **kw) -> LogisticRegression:
    """Binary logistic regression with MLlib's defaults: no penalty, 100 iterations."""
    return LogisticRegression(featuresCol=features, labelCol=label, regParam=0.0,
                              elasticNetParam=0.0, **kw)


def with_probability(predicted: DataFrame, prob_col: str = "probability") -> DataFrame:
    """Replace the probability vector by P(label = 1) and make the prediction an int."""
    return (predicted
            .withColumn(prob_col, vector_to_array(F.col("probability")).getItem(1))
            .withColumn("prediction", F.col("prediction").cast("int")))


def fixed_vocabulary_counts(tokens_col: str, vocabulary: list[str], out_col: str = "features") -> CountVectorizerModel:
    """Term counts over a given vocabulary; other tokens are ignored."""
    return CountVectorizerModel.from_vocabulary(vocabulary, inputCol=tokens_col, outputCol=out_col)


def keyword_count_model(train: DataFrame, tokens_col: str, keywords: list[str],
                        label: str = "label") -> PipelineModel:
    """Counts of fixed keywords followed by unpenalised logistic regression."""
    pipe = Pipeline(stages=[fixed_vocabulary_counts(tokens_col, keywords), unpenalised_logistic(label=label)])
    return pipe.fit(train)


def text_chain(text_col: str, keywords: list[str], label: str = "label") -> Pipeline:
    """Tokenizer, keyword counts and logistic regression as one refittable chain."""
    return Pipeline(stages=[
        null_text_to_empty(text_col),
        whitespace_tokenizer("_text", "_tokens"),
        fixed_vocabulary_counts("_tokens", keywords, "_features"),
        unpenalised_logistic("_features", label),
    ])


MISSING_NUMBER = -1e9  # below any feature, so a tree can set rows without a value apart


def category_tree(train: DataFrame, features: list[str], positive: Column, max_depth: int = 5) -> PipelineModel:
    """A decision tree whose text features are categories and whose other features are numbers.

    The returned chain scores any rows with these columns: a missing number,
    a missing category and one that no training row has are values of their own.
    """
    texts = [c for c, kind in train.dtypes if c in features and kind == "string"]
    numbers = [c for c in features if c not in texts]
    filled = ", ".join(f"coalesce(nanvl(CAST(`{c}` AS DOUBLE), NULL), {MISSING_NUMBER}D) AS `_n_{c}`" for c in numbers)
    stages = [SQLTransformer(statement=f"SELECT *, {filled} FROM __THIS__")] if numbers else []
    bins = 32
    if texts:
        index = StringIndexer(inputCols=texts, outputCols=[f"_c_{c}" for c in texts], handleInvalid="keep").fit(train)
        bins = max(bins, *[len(labels) + 1 for labels in index.labelsArray])
        stages.append(index)
    stages.append(VectorAssembler(inputCols=[f"_c_{c}" if c in texts else f"_n_{c}" for c in features],
                                  outputCol="_features"))
    stages.append(DecisionTreeClassifier(featuresCol="_features", labelCol="_label", maxDepth=max_depth, maxBins=bins))
    two_classes = {"ml_attr": {"type": "nominal", "vals": ["0", "1"]}}
    return Pipeline(stages=stages).fit(train.withColumn("_label", positive.cast("double").alias("_label", metadata=two_classes)))


def hashed_term_features(text_col: str, buckets: int = DEFAULT_BUCKETS) -> PipelineModel:
    """Tokenizer and hashed term counts; every stage is a plain transformer, nothing to fit."""
    return PipelineModel(stages=[
        null_text_to_empty(text_col),
        whitespace_tokenizer("_text", "_tokens"),
        HashingTF(inputCol="_tokens", outputCol="_features", numFeatures=buckets),
    ])


def short_logistic(max_iter: int = 10, label: str = "label") -> LogisticRegression:
    """Logistic regression with a small iteration cap, for tuning."""
    return LogisticRegression(featuresCol="_features", labelCol=label, maxIter=max_iter)


def cross_validate(train: DataFrame, lr: LogisticRegression,
                   reg_params: list[float], fold_col: str, folds: int = 3,
                   label: str = "label") -> CrossValidatorModel:
    """Pick the penalty with the best mean ROC area over the given folds, then refit on all rows.

    Folds come from a column (a hash of the row key), so they repeat on
    every run; ties keep the earlier setting. Pass featurised, cached rows:
    only the estimator is refitted per fold.
    """
    grid = ParamGridBuilder().addGrid(lr.regParam, reg_params).build()
    evaluator = BinaryClassificationEvaluator(labelCol=label, metricName="areaUnderROC", numBins=0)  # exact
    cv = CrossValidator(estimator=lr, estimatorParamMaps=grid, evaluator=evaluator,
                        numFolds=folds, foldCol=fold_col, parallelism=2)
    return cv.fit(train)
