"""Decision trees.

Trees are Spark ML ``DecisionTreeClassifier`` models: Gini impurity, at most
32 bins per feature (split candidates are approximate quantiles taken from a
bounded sample), no minimum gain or leaf size.  Training aggregates per-node
class histograms across executors level by level, so only histograms -- never
rows -- reach the driver.

The number of classes is declared on the label column (Spark's nominal
attribute metadata), so a leaf's class counts always have one entry per class
even when a class is missing from a training sample.
"""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEED = 20170101
DEFAULT_DEPTH = 5
DEFAULT_BINS = 32


def declare_classes(df: DataFrame, label: str, num_classes: int) -> DataFrame:
    """Attach nominal metadata telling Spark ML that ``label`` has ``num_classes`` values."""
    meta = {"ml_attr": {"type": "nominal", "num_vals": int(num_classes), "name": label}}
    return df.withColumn(label, F.col(label).cast("double").alias(label, metadata=meta))


def tree_classifier(label: str, features: str, max_depth: int = DEFAULT_DEPTH,
                    prefix: str = "") -> DecisionTreeClassifier:
    """A Gini tree reading ``features`` and ``label``; outputs are
    ``prediction<prefix>``, ``probability<prefix>`` and ``raw<prefix>``."""
    return DecisionTreeClassifier(
        labelCol=label, featuresCol=features, maxDepth=int(max_depth), maxBins=DEFAULT_BINS,
        impurity="gini", minInstancesPerNode=1, minInfoGain=0.0, seed=SEED,
        predictionCol=f"prediction{prefix}", probabilityCol=f"probability{prefix}",
        rawPredictionCol=f"raw{prefix}",
    )


def fit_tree(df: DataFrame, label: str, features: str, num_classes: int,
             max_depth: int = DEFAULT_DEPTH, prefix: str = "") -> DecisionTreeClassificationModel:
    """Fit one tree on ``df`` (labels declared to have ``num_classes`` values)."""
    return tree_classifier(label, features, max_depth, prefix).fit(declare_classes(df, label, num_classes))


def leaf_scores(prefix: str = "") -> list[F.Column]:
    """The leaf's class counts (``raw``), their shares (``probability``) and the class."""
    return [
        F.col(f"prediction{prefix}").alias("prediction"),
        vector_to_array(F.col(f"probability{prefix}"), "float64").alias("probability"),
        vector_to_array(F.col(f"raw{prefix}"), "float64").alias("raw"),
    ]


def tree_nodes(spark: SparkSession, model: DecisionTreeClassificationModel, path: str) -> DataFrame:
    """One row per node of a fitted tree, read from the model's saved form.

    Columns: node_id, depth (root 0), prediction, impurity, class_counts,
    rows, gain, left_child, right_child (-1 for leaves), feature, threshold
    (NULL for leaves), is_leaf.  Sibling leaves with the same prediction are
    merged by Spark when the model is built.
    """
    model.write().overwrite().save(path)
    data = spark.read.parquet(f"{path}/data")
    # Depths follow from the child links; a tree has at most 2^(depth+1) - 1
    # nodes, so the links are small whatever the training data.
    links = {r["id"]: (r["leftChild"], r["rightChild"]) for r in data.select("id", "leftChild", "rightChild").collect()}
    children = {c for pair in links.values() for c in pair if c >= 0}
    depth, frontier = {}, [(n, 0) for n in links if n not in children]
    while frontier:
        node, d = frontier.pop()
        depth[node] = d
        frontier += [(c, d + 1) for c in links[node] if c >= 0]
    depths = spark.createDataFrame(sorted(depth.items()), "id int, depth int")
    leaf = F.col("leftChild") < 0
    return data.join(depths, "id").select(
        F.col("id").alias("node_id"), "depth",
        "prediction", "impurity",
        F.col("impurityStats").alias("class_counts"),
        F.col("rawCount").alias("rows"),
        F.when(~leaf, F.col("gain")).alias("gain"),
        F.col("leftChild").alias("left_child"), F.col("rightChild").alias("right_child"),
        F.when(~leaf, F.col("split.featureIndex")).alias("feature"),
        F.when(~leaf, F.col("split.leftCategoriesOrThreshold")[0]).alias("threshold"),
        leaf.alias("is_leaf"),
    )
