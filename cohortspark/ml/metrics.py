"""Exact evaluation metrics, computed from counts to avoid pairwise row comparisons and global sorts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count_if,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from cohortspark.functions.names import Names, as_list, col
from cohortspark.functions.numbers import ratio_or_zero
from cohortspark.operators.ranking import compute_cumulative_counts
from cohortspark.operators.reshape import unpivot_finite_values
from cohortspark.operators.selection import drop_missing
from cohortspark.workspace import create_small_table

_METRIC_NAMES = ("precision", "recall", "f1")


def roc_auc(table: DataFrame, scores: Names, label: str) -> DataFrame:
    """Return ``n_positive``, ``n_negative`` and ``roc_auc`` for each score column (``feature``).

    The AUC is the probability that a row with label 1 scores higher than one with label 0, with ties counting as half.
    It is null if either class is absent. Rows with any other label or without a finite score are excluded.
    """
    u_statistic = F.sum(
        F.col("positives") * (F.col("negatives_below") + F.col("negatives") / 2)
    )
    n_positive = zeroifnull(F.sum("positives"))
    n_negative = zeroifnull(F.sum("negatives"))
    all_features_df = create_small_table(
        table.sparkSession, zip(as_list(scores)), "feature string"
    )
    return (
        _count_labels_by_score(table, scores, label)
        .unionByName(all_features_df, allowMissingColumns=True)
        .groupBy("feature")
        .agg(
            n_positive.alias("n_positive"),
            n_negative.alias("n_negative"),
            try_divide(u_statistic, n_positive.cast("double") * n_negative).alias(
                "roc_auc"
            ),
        )
    )


def roc_curve(table: DataFrame, score: str, label: str) -> DataFrame:
    """Return true and false positive counts and rates, using each distinct score as an inclusive ``threshold``."""
    tp = F.col("positives_total") - F.col("positives_below")
    fp = F.col("negatives_total") - F.col("negatives_below")
    return _count_labels_by_score(table, score, label).select(
        F.col("value").cast(table.schema[score].dataType).alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        try_divide(tp, "positives_total").alias("tpr"),
        try_divide(fp, "negatives_total").alias("fpr"),
    )


def classification_report(table: DataFrame, label: str, prediction: str) -> DataFrame:
    """Return precision, recall, F1 and support per class, plus accuracy, macro avg and weighted avg rows.

    Classes are the values that occur as a label or a prediction. A metric with a zero denominator is 0.
    """
    y_true = F.col("truth")
    y_pred = F.col("guess")
    n = F.col("count")
    pair = array(col(label), col(prediction))

    def build_counts(
        name: Column, tp: Column, support: Column, n_predicted: Column
    ) -> Column:
        return struct(
            name.cast("string").alias("row_name"),
            tp.alias("hits"),
            support.alias("support"),
            n_predicted.alias("guessed"),
        )

    zero = lit(0)
    counts = array(
        build_counts(y_true, when(y_true == y_pred, n).otherwise(0), n, zero),
        build_counts(y_pred, zero, zero, n),
    )
    tp = F.col("hits")
    support = F.col("support")
    n_predicted = F.col("guessed")
    per_class_df = (
        drop_missing(table, [label, prediction])
        .groupBy(pair[0].alias("truth"), pair[1].alias("guess"))
        .count()
        .select(inline(counts))
        .groupBy("row_name")
        .agg(*[F.sum(name).alias(name) for name in ("hits", "support", "guessed")])
        .withColumns(
            {
                "precision": ratio_or_zero(tp, n_predicted),
                "recall": ratio_or_zero(tp, support),
                "f1": ratio_or_zero(2 * tp, support + n_predicted),
            }
        )
    )
    total = F.sum(support)
    summary_aggs = {
        "accuracy": lambda _: try_divide(F.sum(tp), total),
        "macro avg": avg,
        "weighted avg": lambda metric: try_divide(
            F.sum(support * F.col(metric)), total
        ),
    }
    summary_rows = [
        struct(
            lit(name).alias("row_name"),
            *[agg_fn(metric).alias(metric) for metric in _METRIC_NAMES],
            total.alias("support")
        )
        for name, agg_fn in summary_aggs.items()
    ]
    summary_df = (
        per_class_df.agg(array(*summary_rows).alias("rows"))
        .select(inline("rows"))
        .filter(support > 0)
    )
    return per_class_df.select("row_name", *_METRIC_NAMES, "support").unionByName(
        summary_df
    )


def f1_score(label: Column, prediction: Column) -> Column:
    """Return an aggregate expression for the F1 score of class 1, which is 0 if no label or prediction is 1."""
    actual_pos = label == 1
    predicted_pos = prediction == 1
    return ratio_or_zero(
        2 * count_if(actual_pos & predicted_pos),
        count_if(actual_pos) + count_if(predicted_pos),
    )


def rmse(target: Column, prediction: Column) -> Column:
    """Return an aggregate expression for the root mean squared error."""
    return sqrt(avg((prediction - target) ** 2))


def _count_labels_by_score(table: DataFrame, scores: Names, label: str) -> DataFrame:
    label_col = col(label).cast("double")
    long_df = unpivot_finite_values(
        table.filter(label_col.isin(0, 1)), scores, (label_col == 1).alias("positive")
    )
    is_positive = F.col("positive")
    return compute_cumulative_counts(
        long_df,
        {"positives": count_if(is_positive), "negatives": count_if(~is_positive)},
    )
