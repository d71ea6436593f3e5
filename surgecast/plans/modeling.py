"""Modelling queries: time split, labels, weights, design matrix, baseline metrics, and
boosted-tree surge models with evaluation, importances, attributions and ablation.

Training runs on a written, labelled feature grid (lineage cut once). Fits that
do not depend on each other (horizons, ablation sets, walk-forward folds) are
submitted from a thread pool so their Spark jobs run concurrently. Trained
models are saved under the output root keyed by a fingerprint of the inputs and
settings, so later queries on the same inputs load them instead of refitting.
"""

from __future__ import annotations

import hashlib
import json
import threading
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgecast import __version__
from surgecast.operators import grid as G
from surgecast.operators import labels as L
from surgecast.operators import model as MD
from surgecast.operators import ranking_metrics as RM
from surgecast.operators import temporal as TF
from surgecast.operators.explain import tree_shap
from surgecast.operators.sampling import seeded_sample
from surgecast.operators.spatial import NOVEL_FEATURES
from surgecast.operators.split import temporal_split as split_cells
from surgecast.plans.surveillance import feature_matrix, grid_parts, stored_parts
from surgecast.schemas import FEEDS
from surgecast.session import join_path, new_run_dir, output_root
from surgecast.sources.sinks import write_json, write_parquet
from surgecast.sources.tables import table_path

HORIZON_LABELS = L.label_columns()
PRIMARY_LABEL = "target_24h"
_FIT_LOCKS: dict[str, threading.Lock] = {}
_LOCKS_GUARD = threading.Lock()


# ---- light queries: split, labels, weights, baseline score ---------------------------

def _labelled_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells with EMS rolling features and look-back labels (only what these queries need)."""
    parts = grid_parts(spark, data_dir)
    cells = parts.cells.select(*G.CELL, "ems_dispatch_count", "ed_admission_count")
    cells = TF.temporal_features(cells, signals=[("ems_dispatch_count", "ems_dispatch")]).checkpoint()
    return L.surge_labels(cells, mode="lookback")


def temporal_split(spark: SparkSession, data_dir: str, test_share: float = 0.2) -> DataFrame:
    """Earliest 80 percent of cells by (window_start, zip_code) train, the rest test."""
    grid = grid_parts(spark, data_dir).grid.select(*G.CELL)
    return split_cells(grid, test_share).select(*G.CELL, "split")


def _labels_with_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_cells(_labelled_cells(spark, data_dir))


def label_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive rate of each horizon's label over all cells and per split."""
    df = _labels_with_split(spark, data_dir)
    aggs = [F.count(F.lit(1)).alias("rows")] + [F.sum(c).alias(c) for c in HORIZON_LABELS]
    per = df.rollup("split").agg(*aggs).withColumn("part", F.coalesce(F.col("split"), F.lit("all")))
    parts = [per.select(F.lit(MD.HORIZON_NAMES[c]).alias("horizon"), "part", F.col("rows").cast("bigint"),
                        F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("positives")) for c in HORIZON_LABELS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    full = out.where(F.col("part").isin("all", "train", "test"))
    spark_ = df.sparkSession
    expected = spark_.createDataFrame([(MD.HORIZON_NAMES[c], p) for c in HORIZON_LABELS
                                       for p in ("all", "train", "test")], "horizon string, part string")
    res = expected.join(full, ["horizon", "part"], "left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    pos = F.coalesce(F.col("positives"), F.lit(0)).cast("bigint")
    return res.select("horizon", "part", rows.alias("rows"), pos.alias("positives"),
                      F.when(rows > 0, pos / rows).alias("positive_rate"))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive-row weight per horizon from the training split."""
    train = _labels_with_split(spark, data_dir).where(F.col("split") == "train")
    return MD.class_weight_counts(train, HORIZON_LABELS)


def _baseline_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored cells, materialised once: the exact metrics run several jobs over them."""
    df = _labelled_cells(spark, data_dir)
    return df.select(*G.CELL, F.col(PRIMARY_LABEL).alias("y_true"),
                     F.col("ems_dispatch_rolling_1w").alias("y_pred")).checkpoint()


def baseline_score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area of the 1-week EMS mean as a stand-in surge score."""
    return RM.roc_auc(_baseline_scored(spark, data_dir))


def baseline_score_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact step-sum average precision of the stand-in score."""
    return RM.average_precision(_baseline_scored(spark, data_dir))


def baseline_score_precision_at_top(spark: SparkSession, data_dir: str, fraction: float = 0.05) -> DataFrame:
    """Share of true surges among the top 5 percent of cells by the stand-in score."""
    return RM.precision_at_top(_baseline_scored(spark, data_dir), fraction)


def approx_baseline_auc(spark: SparkSession, data_dir: str, bins: int = 1000) -> DataFrame:
    """ROC area from Spark's binned evaluator (distinct scores grouped into at most ``bins``)."""
    scored = _baseline_scored(spark, data_dir).select(
        F.col("y_pred").alias("rawPrediction"), F.col("y_true").cast("double").alias("label"))
    counts = scored.agg(F.count_if(F.col("label") == 1).alias("p"), F.count_if(F.col("label") == 0).alias("n")).first()
    auc = None
    if counts["p"] > 0 and counts["n"] > 0:
        auc = BinaryClassificationEvaluator(metricName="areaUnderROC", numBins=bins).evaluate(scored)
    return spark.createDataFrame([(auc,)], "auc double")


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready rows: sanitised numeric and boolean features plus integer labels."""
    parts = grid_parts(spark, data_dir)
    return MD.design_matrix(feature_matrix(parts))


def cell_sample(spark: SparkSession, data_dir: str, n: int = 200000, seed: int = 42) -> DataFrame:
    """Exactly min(n, cells) grid cells. Each cell has its features and labels, so keys alone are drawn."""
    return seeded_sample(grid_parts(spark, data_dir).grid.select(*G.CELL), list(G.CELL), n, seed)


# ---- training -------------------------------------------------------------------------

@dataclass
class TrainingData:
    frame: DataFrame          # design matrix with split and all labels, read back from storage
    features: list[str]
    run_dir: str
    fingerprint: str
    params: MD.BoostingParams

    @property
    def train(self) -> DataFrame:
        return self.frame.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.frame.where(F.col("split") == "test")


def _input_fingerprint(spark: SparkSession, data_dir: str, extra: dict) -> str:
    """Hash of every input file's path, size and modification time, plus settings."""
    parts = [data_dir, __version__, json.dumps(extra, sort_keys=True)]
    for name in ["zip_profiles"] + [f.table for f in FEEDS]:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(table_path(data_dir, name))
        digest = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))
        parts.append(f"{name}:{files.agg(digest).first()[0]}")
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def _completed(spark: SparkSession, pattern: str) -> str | None:
    """The first path matching ``pattern`` (a glob ending in a success marker), without the marker."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(p)
    if not found:
        return None
    paths = sorted(str(f.getPath().toString()) for f in found)
    return paths[0]


def _attempt() -> str:
    return f"attempt-{uuid.uuid4().hex[:12]}"


def prepare_training(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                     test_share: float = 0.2,
                     params: MD.BoostingParams = MD.BoostingParams()) -> TrainingData:
    """The labelled, split design matrix, written once per input snapshot and settings.

    It is stored under the output root keyed by a fingerprint of the inputs, so every
    modelling query on the same inputs reads the same table (and the same models).
    Each build writes a fresh attempt folder; readers take a completed one.
    """
    run_dir = run_dir or new_run_dir(spark, "risk_model")
    fp = _input_fingerprint(spark, data_dir, {"test_share": test_share, "params": params.as_dict()})
    shared = join_path(output_root(spark), "training", fp)
    done = _completed(spark, join_path(shared, "attempt-*", "labelled_grid", "_SUCCESS"))
    if done is None:
        attempt = join_path(shared, _attempt())
        parts = stored_parts(grid_parts(spark, data_dir), attempt)
        matrix = feature_matrix(parts, cells=split_cells(parts.cells, test_share))
        design = MD.design_matrix(matrix, MD.select_features(matrix), keep=("split",))
        done = write_parquet(design, join_path(attempt, "labelled_grid"))
    else:
        done = done.rsplit("/", 1)[0]
    frame = spark.read.parquet(done)
    return TrainingData(frame, MD.select_features(frame), run_dir, fp, params)


def _model_root(spark: SparkSession, td: TrainingData, name: str) -> str:
    return join_path(output_root(spark), "models", td.fingerprint, name)


def model_for(spark: SparkSession, td: TrainingData, label: str, features: list[str] | None = None,
              name: str | None = None, train: DataFrame | None = None) -> PipelineModel:
    """Load the model stored for these inputs and settings, or fit and store it."""
    features = features or td.features
    name = name or label
    root = _model_root(spark, td, name)
    with _LOCKS_GUARD:
        lock = _FIT_LOCKS.setdefault(root, threading.Lock())
    with lock:  # concurrent requests for one model fit it once
        marker = _completed(spark, join_path(root, "attempt-*", "metadata", "_SUCCESS"))
        if marker is not None:
            return PipelineModel.load(marker.rsplit("/", 2)[0])
        model = MD.fit_boosted_trees(train if train is not None else td.train, features, label, td.params)
        model.write().save(join_path(root, _attempt()))
        return model


def _parallel(fns) -> list:
    with ThreadPoolExecutor(max_workers=max(1, len(fns))) as pool:
        futures = [pool.submit(fn) for fn in fns]
        return [f.result() for f in futures]


def _metrics_row(scored: DataFrame) -> dict:
    auc = RM.roc_auc(scored).first()["auc"]
    ap = RM.average_precision(scored).first()["average_precision"]
    top = RM.precision_at_top(scored).first()["precision_at_top"]
    single_class = auc is None

    def r4(x):
        return None if (x is None or single_class) else round(float(x), 4)
    return {"auc_roc": r4(auc), "avg_precision": r4(ap), "precision_at_top5pct": r4(top)}


def _scored(model: PipelineModel, test: DataFrame, label: str) -> DataFrame:
    out = MD.positive_probability(model, test)
    return out.select(*G.CELL, F.col(label).alias("y_true"), "y_pred")


def split_importance(spark: SparkSession, model: PipelineModel, features: list[str], path: str) -> DataFrame:
    """Split counts per feature over all trees (0 for unused features), from the saved model."""
    model.write().overwrite().save(path)
    nodes = spark.read.parquet(join_path(path, "stages", "1_*", "data"))
    splits = (nodes.where(F.col("nodeData.leftChild") >= 0)
              .groupBy(F.col("nodeData.split.featureIndex").alias("idx")).agg(F.count(F.lit(1)).alias("n")))
    names = spark.createDataFrame(list(enumerate(features)), "idx int, feature string")
    out = names.join(splits, "idx", "left").select(
        "feature", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("importance"),
        F.col("feature").isin(*NOVEL_FEATURES).alias("novel"))
    return out


def _ranked_importance(imp: DataFrame) -> DataFrame:
    from pyspark.sql import Window
    w = Window.orderBy(F.desc("importance"), F.asc("feature"))
    return imp.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "importance", "novel")


def _ablation_jobs(spark: SparkSession, td: TrainingData) -> list:
    """One job per feature set; the full set is the 24-hour model itself."""
    def run(name, feats):
        def fit():
            model_name = PRIMARY_LABEL if feats == td.features else f"ablation_{name}"
            model = model_for(spark, td, PRIMARY_LABEL, feats, name=model_name)
            return name, len(feats), RM.roc_auc(_scored(model, td.test, PRIMARY_LABEL)).first()["auc"]
        return fit
    return [run(k, v) for k, v in MD.feature_sets(td.features).items()]


def _ablation_table(spark: SparkSession, results: list) -> DataFrame:
    base = {n: a for n, _, a in results}.get("event_counts_only")
    rows = [(n, k, a, None if a is None or base is None else a - base) for n, k, a in results]
    return spark.createDataFrame(rows, "feature_set string, n_features int, auc_roc double, delta double")


def risk_model_training(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                        params: MD.BoostingParams = MD.BoostingParams()) -> DataFrame:
    """Train one surge model per horizon, evaluate on the test split, and write the models,
    predictions, importances and nested results (with the 24-hour ablation)."""
    td = prepare_training(spark, data_dir, run_dir, params=params)
    labels = [c for c in HORIZON_LABELS if c in td.frame.columns]
    n_train, n_test = td.train.count(), td.test.count()

    def horizon(label):
        def run():
            model = model_for(spark, td, label)
            model.write().overwrite().save(join_path(td.run_dir, "models", label))
            scored = _scored(model, td.test, label)
            write_parquet(scored, join_path(td.run_dir, "predictions", label))
            imp = split_importance(spark, model, td.features, join_path(td.run_dir, "importance_model", label))
            write_parquet(_ranked_importance(imp), join_path(td.run_dir, "importance", label))
            return label, _metrics_row(spark.read.parquet(join_path(td.run_dir, "predictions", label)))
        return run
    jobs = [horizon(c) for c in labels]
    ablation_jobs = _ablation_jobs(spark, td)
    done = _parallel(jobs + ablation_jobs)
    results = dict(done[:len(jobs)])
    ablation = _ablation_table(spark, done[len(jobs):])
    abl = {r["feature_set"]: {"n_features": r["n_features"],
                                **{k: None if r[k] is None else round(r[k], 4) for k in ("auc_roc", "delta")}}
           for r in ablation.collect()}
    rows = []
    for label in labels:
        m = results[label]
        rows.append((MD.HORIZON_NAMES[label], n_train, n_test, len(td.features), m["auc_roc"], m["avg_precision"],
                     m["precision_at_top5pct"]))
    schema = ("horizon string, n_train bigint, n_test bigint, n_features int, auc_roc double, "
              "avg_precision double, precision_at_top5pct double")
    summary = spark.createDataFrame(rows, schema)
    nested = summary.withColumn("ablation", F.when(F.col("horizon") == "24h", F.lit(json.dumps(abl))))
    write_json(nested.withColumn("ablation", F.from_json("ablation", "map<string, struct<n_features: int, "
                                                         "auc_roc: double, delta: double>>")),
               join_path(td.run_dir, "results"))
    return summary


def score_predictions(spark: SparkSession, data_dir: str,
                      params: MD.BoostingParams = MD.BoostingParams()) -> DataFrame:
    """Every test cell with its 24-hour label and the model's surge probability."""
    td = prepare_training(spark, data_dir, params=params)
    model = model_for(spark, td, PRIMARY_LABEL)
    return _scored(model, td.test, PRIMARY_LABEL)


def feature_importance(spark: SparkSession, data_dir: str,
                       params: MD.BoostingParams = MD.BoostingParams()) -> DataFrame:
    """Features of the 24-hour model ranked by split count, novel features flagged."""
    td = prepare_training(spark, data_dir, params=params)
    model = model_for(spark, td, PRIMARY_LABEL)
    imp = split_importance(spark, model, td.features, join_path(td.run_dir, "importance_model", PRIMARY_LABEL))
    return _ranked_importance(imp)


def shap_attributions(spark: SparkSession, data_dir: str,
                      params: MD.BoostingParams = MD.BoostingParams()) -> DataFrame:
    """Exact path-dependent Tree SHAP values in log-odds for every test cell and feature."""
    td = prepare_training(spark, data_dir, params=params)
    model = model_for(spark, td, PRIMARY_LABEL)
    path = join_path(td.run_dir, "explained_model")
    model.write().overwrite().save(path)
    return tree_shap(spark, path, td.test, td.features, keys=list(G.CELL))


def ablation_study(spark: SparkSession, data_dir: str,
                   params: MD.BoostingParams = MD.BoostingParams()) -> DataFrame:
    """24-hour ROC area for four feature sets, with the change against event counts only."""
    td = prepare_training(spark, data_dir, params=params)
    return _ablation_table(spark, _parallel(_ablation_jobs(spark, td)))


def model_roundtrip(spark: SparkSession, data_dir: str,
                    params: MD.BoostingParams = MD.BoostingParams()) -> DataFrame:
    """Save each horizon's model, load it back in a fresh read, and score test cells with both."""
    td = prepare_training(spark, data_dir, params=params)
    labels = [c for c in HORIZON_LABELS if c in td.frame.columns]

    def run(label):
        def go():
            model = model_for(spark, td, label)
            path = join_path(td.run_dir, "roundtrip", label)
            model.write().overwrite().save(path)
            loaded = PipelineModel.load(path)
            saved = MD.positive_probability(model, td.test, "y_pred_saved").select(*G.CELL, "y_pred_saved")
            again = MD.positive_probability(loaded, td.test, "y_pred_loaded").select(*G.CELL, "y_pred_loaded")
            return saved.join(again, list(G.CELL)).select(F.lit(MD.HORIZON_NAMES[label]).alias("horizon"),
                                                          *G.CELL, "y_pred_saved", "y_pred_loaded")
        return go
    outs = _parallel([run(c) for c in labels])
    out = outs[0]
    for o in outs[1:]:
        out = out.unionByName(o)
    return out


def walk_forward_validation(spark: SparkSession, data_dir: str, min_history_months: int = 12,
                            params: MD.BoostingParams = MD.BoostingParams()) -> DataFrame:
    """Expanding monthly folds: train on all earlier months, test on the next one."""
    td = prepare_training(spark, data_dir, params=params)
    frame = td.frame.withColumn("_month", F.trunc(F.col("window_start").cast("date"), "month"))
    months = [r[0] for r in frame.select("_month").distinct().orderBy("_month").collect()]

    def fold(k):
        def run():
            test_month = months[k]
            train = frame.where(F.col("_month") < F.lit(test_month))
            test = frame.where(F.col("_month") == F.lit(test_month))
            model = model_for(spark, td, PRIMARY_LABEL, name=f"walk_forward_{test_month.isoformat()}", train=train)
            auc = RM.roc_auc(_scored(model, test, PRIMARY_LABEL)).first()["auc"]
            return test_month, train.count(), test.count(), auc
        return run
    rows = _parallel([fold(k) for k in range(min_history_months, len(months))])
    return spark.createDataFrame(rows, "test_month date, n_train bigint, n_test bigint, auc_roc double")
