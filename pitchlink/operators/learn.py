"""Model fitting on Spark: least squares through a distributed Gram matrix, and a link classifier."""

from __future__ import annotations

import warnings
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _gram_partials(columns: Sequence[str], target: str):
    p = len(columns) + 1

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gram = np.zeros((p, p))
        xty = np.zeros(p)
        yty = 0.0
        n = 0
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.column_stack([np.ones(len(pdf)), pdf[list(columns)].to_numpy(dtype=float)])
            y = pdf[target].to_numpy(dtype=float)
            gram += x.T @ x
            xty += x.T @ y
            yty += float(y @ y)
            n += len(pdf)
        values = np.concatenate([gram.ravel(), xty, [yty, float(n)]])
        yield pd.DataFrame({"k": np.arange(len(values), dtype=np.int64), "v": values})

    return partial


def least_squares(df: DataFrame, columns: Sequence[str], target: str) -> tuple[np.ndarray, int]:
    """Coefficients ``[intercept, *columns]`` minimising squared error, smallest norm if not unique.

    Each partition sums its ``X'X`` and ``X'y`` with numpy; Spark adds the partial sums by entry,
    so only ``(p + 1)^2 + p + 3`` numbers reach the driver, whatever the row count. The driver
    solves the normal equations by SVD, which gives the minimum-norm solution when ``X'X`` is
    singular. Returns the coefficients and the number of rows.
    """
    p = len(columns) + 1
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.DoubleType())])
    sums = (
        df.select(*columns, target)
        .mapInPandas(_gram_partials(columns, target), schema)
        .groupBy("k")
        .agg(F.sum("v").alias("v"))
        .collect()
    )
    values = np.zeros(p * p + p + 2)
    for row in sums:
        values[row["k"]] = row["v"]
    n = int(round(values[-1]))
    if n == 0:
        return np.zeros(p), 0
    gram = values[: p * p].reshape(p, p)
    xty = values[p * p : p * p + p]
    coef, *_ = np.linalg.lstsq(gram, xty, rcond=None)
    return coef, n


def coefficients_frame(spark: SparkSession, terms: Sequence[str], coef: np.ndarray, n: int) -> DataFrame:
    """One row per term: ``term, coefficient, n``; no rows when ``n`` is zero."""
    schema = T.StructType(
        [
            T.StructField("term", T.StringType()),
            T.StructField("coefficient", T.DoubleType()),
            T.StructField("n", T.LongType()),
        ]
    )
    rows = [(t, float(c), n) for t, c in zip(terms, coef)] if n else []
    return spark.createDataFrame(rows, schema)


def fit_and_score(
    train: DataFrame, score: DataFrame, features: Sequence[str], label: str, reg: float = 1e-3, max_iterations: int = 200
) -> DataFrame:
    """Fit logistic regression on ``train`` and add a ``score`` column (probability of class 1) to ``score``.

    The fit stops when it converges; one that is stopped by ``max_iterations`` gives a warning.
    """
    assembler = VectorAssembler(inputCols=list(features), outputCol="__features", handleInvalid="keep")
    model = LogisticRegression(
        featuresCol="__features", labelCol=label, regParam=reg, maxIter=max_iterations, probabilityCol="__prob"
    )
    fitted = Pipeline(stages=[assembler, model]).fit(train)
    if fitted.stages[-1].summary.totalIterations >= max_iterations:
        warnings.warn(f"the classifier did not converge in {max_iterations} iterations", stacklevel=2)
    return (
        fitted.transform(score)
        .withColumn("score", vector_to_array(F.col("__prob"))[1])
        .drop("__features", "__prob", "rawPrediction", "prediction")
    )


def category_probabilities(counts: DataFrame, wanted: DataFrame, columns: Sequence[str], n: str, hits: str) -> DataFrame:
    """The probability of a hit for each combination of categories in ``wanted``, as column ``probability``.

    ``counts`` has a row per combination seen, with its cases ``n`` and their ``hits``; there must be both
    hits and misses. ``columns`` are strings without nulls. A logistic regression on the single categories
    gives a broad estimate for every combination, which its own cases then correct: the less combinations
    differ from the broad estimates beyond chance, the more cases it takes. A category that ``counts``
    lacks changes nothing. The models read combinations only, however many cases they stand for.
    """
    outcome = lambda hit, cases: F.struct(F.lit(hit).alias("hit"), cases.cast("double").alias("cases"))
    both = F.array(outcome(1.0, F.col(hits)), outcome(0.0, F.col(n) - F.col(hits)))
    train = counts.select(*columns, F.inline(both)).where("cases > 0")
    all_cases = counts.agg(F.sum(n)).first()[0]
    coded, single = [f"__{c}_code" for c in columns], [f"__{c}_is" for c in columns]
    stages = [
        StringIndexer(inputCols=list(columns), outputCols=coded, handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=coded, outputCols=single, handleInvalid="keep"),
        VectorAssembler(inputCols=single, outputCol="__features"),
        # The penalty amounts to log odds that spread by about 1 between categories, whatever their size.
        LogisticRegression(
            featuresCol="__features",
            labelCol="hit",
            weightCol="cases",
            regParam=1 / all_cases,
            standardization=False,
            maxIter=200,
            probabilityCol="__prob",
        ),
    ]
    combinations = wanted.select(*columns).unionByName(counts.select(*columns)).distinct()
    broad = Pipeline(stages=stages).fit(train).transform(combinations).select(*columns, vector_to_array("__prob")[1].alias("__p"))
    own = broad.join(counts.select(*columns, F.col(n).alias("__n"), F.col(hits).alias("__hits")), list(columns), "left")
    own = own.fillna(0, ["__n", "__hits"])
    # Squared errors of combinations of n cases grow with n by chance, and with n squared if they truly differ.
    error = (F.col("__hits") - F.col("__n") * F.col("__p")) ** 2 / (F.col("__p") * (1 - F.col("__p")))
    excess, pairs = own.agg(F.sum(error - F.col("__n")), F.sum(F.col("__n") * (F.col("__n") - 1.0))).first()
    alike = min(max(excess / pairs if pairs else 0.0, 0.0), 1.0)
    # The share of its own rate that a combination is judged by.
    trust = F.col("__n") * alike / (1 + (F.col("__n") - 1) * alike) if alike else F.lit(0.0)
    rate = F.coalesce(F.try_divide(F.col("__hits"), F.col("__n")), F.col("__p"))
    return own.select(*columns, (F.col("__p") + trust * (rate - F.col("__p"))).alias("probability"))
